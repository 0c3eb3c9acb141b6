WITH $snapshot_records,
$merged_records
SELECT updated_date, count(name) AS coin_count, sum(market_cap)::BIGINT AS total_market_cap
FROM merged WHERE is_valid GROUP BY ALL
