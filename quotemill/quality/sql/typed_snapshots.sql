WITH $snapshot_records
SELECT id, name, $numeric_fields,
    ath_instant AS ath_date, atl_instant AS atl_date, instant AS last_updated, avg_7d, max_7d, low_7d
FROM records
