WITH $snapshot_records,
$merged_records
SELECT $history_fields, copies FROM merged
