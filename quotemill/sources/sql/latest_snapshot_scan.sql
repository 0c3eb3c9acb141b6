WITH $newest_file,
$landed_records
$flat_records
