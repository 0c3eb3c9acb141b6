-- The usable rows of the history, and the quotes, daily closes and daily returns that they give.
priced AS (
    SELECT * FROM market_history
    WHERE id IS NOT NULL AND last_updated IS NOT NULL AND current_price > 0 AND isfinite(current_price)
),
quotes AS (SELECT id, last_updated, max(current_price) AS price FROM priced GROUP BY ALL),
closes AS (
    SELECT id, updated_date, current_price AS close_price, market_cap, total_volume
    FROM priced WHERE updated_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, updated_date
        ORDER BY last_updated DESC, current_price DESC, market_cap DESC, total_volume DESC
    ) = 1
),
returns AS (
    SELECT c.id, c.updated_date, p.close_price AS previous_close, c.close_price,
        ln(c.close_price / p.close_price) AS log_return
    FROM closes c JOIN closes p ON p.id = c.id AND p.updated_date = c.updated_date - 1
)
