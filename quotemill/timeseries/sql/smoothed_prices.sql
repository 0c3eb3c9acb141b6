WITH $price_series,
steps AS (
    SELECT id, price, epoch_us(last_updated) AS t,
        1 - coalesce(pow(0.5, (t - lag(t) OVER (PARTITION BY id ORDER BY t)) / 86400e6), 0) AS weight
    FROM quotes
),
day_ends AS (
    SELECT id, make_timestamp(t)::DATE AS quote_date, max(t) AS day_end, arg_max(price, t) AS last_price
    FROM steps GROUP BY ALL
)
SELECT d.id, quote_date, last_price,
    sum(price * weight * pow(0.5, (day_end - t) / 86400e6)) AS smoothed_price
FROM day_ends d JOIN steps s ON s.id = d.id AND t <= day_end GROUP BY ALL
