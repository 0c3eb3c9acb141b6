SELECT id, updated_date, last_updated, current_price, median(current_price) OVER w AS median_price
FROM market_history
WHERE id IS NOT NULL AND updated_date IS NOT NULL AND isfinite(current_price)
WINDOW w AS (PARTITION BY id, date_trunc('week', updated_date))
QUALIFY count(*) OVER w >= 5 AND median_price > 0
    AND (current_price > 4 * median_price OR current_price < median_price / 4)
