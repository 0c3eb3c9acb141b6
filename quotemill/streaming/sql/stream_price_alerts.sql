WITH $snapshot_records,
accepted AS (
    SELECT id, instant, current_price FROM records
    WHERE is_valid AND id IS NOT NULL AND instant IS NOT NULL
        AND current_price > 0 AND isfinite(current_price)
    QUALIFY coalesce(instant > max(instant) OVER (
        PARTITION BY id ORDER BY fetched NULLS FIRST, instant, current_price DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT id, instant AS last_updated, current_price, lag(instant) OVER w AS previous_updated,
    lag(current_price) OVER w AS previous_price, current_price / previous_price - 1 AS price_change
FROM accepted WINDOW w AS (PARTITION BY id ORDER BY instant)
QUALIFY current_price >= 1.1 * previous_price OR current_price <= 0.9 * previous_price
