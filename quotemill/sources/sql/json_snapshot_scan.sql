WITH files AS (SELECT * FROM landed_files),
$landed_records
$flat_records
