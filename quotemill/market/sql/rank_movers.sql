WITH $price_series,
ranked AS (
    SELECT id, updated_date, market_cap,
        rank() OVER (PARTITION BY updated_date ORDER BY market_cap DESC)::INT AS cap_rank
    FROM closes
)
SELECT c.*, p.cap_rank AS previous_rank, p.cap_rank - c.cap_rank AS places_gained
FROM ranked c LEFT JOIN ranked p ON p.id = c.id AND p.updated_date = c.updated_date - 1
