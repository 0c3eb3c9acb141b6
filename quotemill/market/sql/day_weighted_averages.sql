WITH weighted AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY name, updated_date) AS weight
    FROM market_history WHERE updated_date IS NOT NULL
)
SELECT name, count(*) AS row_count, count(DISTINCT updated_date) AS day_count,
    sum(market_cap * weight) / day_count AS day_weighted_cap,
    sum(current_price * weight) / day_count AS day_weighted_price,
    avg(market_cap) AS row_weighted_cap, avg(current_price) AS row_weighted_price
FROM weighted GROUP BY name
