WITH $snapshot_records,
$merged_records
SELECT (SELECT count(*) FROM records) AS raw_rows,
    (SELECT count(*) FROM records WHERE NOT is_readable) AS unreadable_rows,
    count(*) AS rows_before,
    count(*) FILTER (is_valid) AS rows_after,
    rows_before - rows_after AS rows_removed,
    rows_after * 10 > rows_before AS gate_passed
FROM merged
