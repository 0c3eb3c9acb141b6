SELECT id, name, updated_date, total_volume, market_cap
FROM market_history WHERE total_volume <> 0 AND market_cap <> 0
