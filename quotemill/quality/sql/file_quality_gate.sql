WITH $snapshot_records,
$merged_records
SELECT source_file, count(is_valid) AS rows_before, count(*) FILTER (is_valid) AS rows_after,
    rows_after * 10 > rows_before AS gate_passed
FROM (SELECT DISTINCT source_file FROM raw) LEFT JOIN file_merged USING (source_file)
GROUP BY source_file
