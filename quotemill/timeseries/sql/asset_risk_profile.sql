WITH $price_series,
falls AS (
    SELECT id, updated_date,
        1 - close_price / max(close_price) OVER (PARTITION BY id ORDER BY updated_date) AS drawdown
    FROM closes
)
SELECT id, count(log_return) AS return_count, stddev_samp(log_return) AS volatility,
    min(log_return) AS worst_return, max(drawdown) AS max_drawdown,
    first(updated_date ORDER BY drawdown DESC, updated_date) AS trough_date
FROM falls LEFT JOIN returns USING (id, updated_date) GROUP BY id
