SELECT id, name, updated_date, total_volume, market_cap, $volume_ratio AS vol_market_ratio
FROM market_history WHERE total_volume <> 0 AND market_cap <> 0
