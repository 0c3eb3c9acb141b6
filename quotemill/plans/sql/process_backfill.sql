WITH files AS (SELECT * FROM landed_files),
$landed_records,
$typed_records,
$merged_records
SELECT $history_fields FROM merged WHERE is_valid
