WITH $snapshot_records,
points AS (
    SELECT id, instant, unnest(prices) AS price,
        epoch_us(instant) // 3600000000 + generate_subscripts(prices, 1) - len(prices) AS hour
    FROM records WHERE id IS NOT NULL AND instant IS NOT NULL
)
SELECT id, to_timestamp(hour * 3600) AS price_hour,
    first(p.price ORDER BY instant DESC, p.price DESC) AS price, count(*) AS source_count
FROM points p WHERE isfinite(p.price) GROUP BY id, hour
