WITH $price_series,
calendar AS (
    SELECT updated_date, lag(updated_date) OVER (ORDER BY updated_date) AS previous_date
    FROM closes GROUP BY updated_date
),
steps AS (
    SELECT d.updated_date, count(p.id) AS member_count,
        coalesce(sum(p.market_cap * (c.close_price / p.close_price - 1)) / sum(p.market_cap), 0)
            AS index_return
    FROM calendar d JOIN closes c ON c.updated_date = d.updated_date
    LEFT JOIN closes p ON p.id = c.id AND p.updated_date = previous_date AND p.market_cap > 0
    GROUP BY ALL
)
SELECT *, 100 * product(1 + index_return) OVER (ORDER BY updated_date) AS index_level FROM steps
