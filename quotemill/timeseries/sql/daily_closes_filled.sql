WITH $price_series,
days AS (
    SELECT id,
        unnest(generate_series(min(updated_date), max(updated_date), INTERVAL 1 DAY))::DATE AS close_date
    FROM closes GROUP BY id
)
SELECT d.id, close_date, close_price, market_cap, (close_date - updated_date)::INT AS days_stale
FROM days d ASOF JOIN closes c ON d.id = c.id AND close_date >= updated_date
