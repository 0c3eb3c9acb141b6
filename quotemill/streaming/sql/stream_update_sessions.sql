WITH $snapshot_records,
updates AS (
    SELECT id, instant, count(*) AS copies,
        epoch_us(instant) - lag(epoch_us(instant)) OVER (PARTITION BY id ORDER BY instant) AS waited
    FROM records WHERE id IS NOT NULL AND instant IS NOT NULL GROUP BY id, instant
),
numbered AS (
    SELECT *, count(*) FILTER (waited > 36 * 3600e6) OVER (PARTITION BY id ORDER BY instant) AS spell
    FROM updates
)
SELECT id, min(instant) AS first_update, max(instant) AS last_update,
    sum(copies)::BIGINT AS record_count
FROM numbered GROUP BY id, spell
