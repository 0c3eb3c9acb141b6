WITH $snapshot_records
SELECT source_file, id, instant AS last_updated, ath_instant AS ath_date, atl_instant AS atl_date
FROM records
