WITH $price_series
SELECT id, last_updated, price,
    max(price) OVER last_day AS trailing_high, min(price) OVER last_day AS trailing_low,
    count(*) OVER last_day AS trailing_count, last_value(price) OVER day_before AS earlier_price,
    100 * (price / earlier_price - 1) AS change_percentage
FROM quotes
WINDOW last_day AS (
    PARTITION BY id ORDER BY epoch_us(last_updated) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
), day_before AS (
    PARTITION BY id ORDER BY epoch_us(last_updated)
    RANGE BETWEEN 172800000000 PRECEDING AND 86400000000 PRECEDING
)
