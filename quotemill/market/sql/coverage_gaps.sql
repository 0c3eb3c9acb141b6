WITH seen AS (
    SELECT DISTINCT id, updated_date AS day FROM market_history
    WHERE id IS NOT NULL AND updated_date IS NOT NULL
),
expected AS (
    SELECT id,
        unnest(generate_series(min(day), (SELECT max(day) FROM seen), INTERVAL 1 DAY))::DATE AS day
    FROM seen GROUP BY id
),
missing AS (
    SELECT *, day - row_number() OVER (PARTITION BY id ORDER BY day)::INT AS run,
        day NOT IN (SELECT day FROM seen) AS is_outage
    FROM (SELECT * FROM expected EXCEPT SELECT * FROM seen)
)
SELECT id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days,
    (count(*) FILTER (is_outage))::INT AS outage_days, gap_end = (SELECT max(day) FROM seen) AS is_open
FROM missing GROUP BY id, run
