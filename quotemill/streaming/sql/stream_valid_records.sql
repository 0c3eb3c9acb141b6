WITH $snapshot_records
SELECT DISTINCT id, instant AS last_updated, current_price, market_cap, total_volume
FROM records WHERE is_valid
