WITH $snapshot_records
SELECT fetched::DATE AS fetch_date, updated_date, (fetched::DATE - updated_date)::INT AS days_late,
    count(*) AS record_count, count(DISTINCT id) AS asset_count
FROM records GROUP BY ALL
