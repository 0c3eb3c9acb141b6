WITH $snapshot_records
SELECT source_file, id, last_updated, updated_date FROM records
