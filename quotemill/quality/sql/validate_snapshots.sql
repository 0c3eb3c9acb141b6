WITH $snapshot_records,
$merged_records
SELECT $history_fields FROM merged WHERE is_valid
