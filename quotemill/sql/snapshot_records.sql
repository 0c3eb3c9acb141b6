raw AS (SELECT * FROM market_snapshots),
$typed_records
