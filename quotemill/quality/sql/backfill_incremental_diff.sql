WITH $snapshot_records,
$merged_records,
gated AS (
    SELECT * FROM file_merged
    WINDOW file AS (PARTITION BY source_file)
    QUALIFY sum(is_valid::INT) OVER file * 10 > count(*) OVER file
),
backfill AS (SELECT name, count(*) AS n, avg(market_cap) AS cap FROM merged WHERE is_valid GROUP BY ALL),
stepwise AS (SELECT name, count(*) AS n, avg(market_cap) AS cap FROM gated WHERE is_valid GROUP BY ALL)
SELECT b.name, b.n AS backfill_rows, coalesce(s.n, 0) AS incremental_rows,
    b.cap AS backfill_avg_cap, s.cap AS incremental_avg_cap
FROM backfill b LEFT JOIN stepwise s ON b.name IS NOT DISTINCT FROM s.name
