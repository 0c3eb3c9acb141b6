WITH $snapshot_records
SELECT source_file, id, last_updated, avg_7d, max_7d, low_7d FROM records
