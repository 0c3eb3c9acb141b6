WITH $newest_file,
$landed_records,
$typed_records,
$merged_records
SELECT * FROM market_history
UNION ALL
SELECT $history_fields FROM merged WHERE is_valid
