WITH $snapshot_records
SELECT id FROM records EXCEPT SELECT id FROM records WHERE is_valid
