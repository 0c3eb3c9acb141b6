WITH files AS (SELECT * FROM landed_files WHERE file_name LIKE '%.json'),
$landed_records,
$typed_records,
$merged_records,
gated AS (
    SELECT *, ath_instant AS ath_date, atl_instant AS atl_date, instant AS last_updated
    FROM file_merged
    WINDOW file AS (PARTITION BY source_file)
    QUALIFY sum(is_valid::INT) OVER file * 10 > count(*) OVER file
),
first_seen AS (
    SELECT * FROM gated WHERE is_valid
    QUALIFY source_file = min(source_file) OVER (PARTITION BY id, last_updated)
)
SELECT * FROM market_history
UNION ALL
SELECT $history_fields FROM first_seen f
WHERE NOT EXISTS (
    SELECT 1 FROM market_history h
    WHERE h.id IS NOT DISTINCT FROM f.id AND h.last_updated IS NOT DISTINCT FROM f.last_updated
)
