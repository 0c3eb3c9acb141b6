SELECT source_file, id, last_updated,
    current_price, market_cap, total_volume, circulating_supply, total_supply
FROM market_snapshots
WHERE current_price >= 0 AND market_cap >= 0 AND total_volume >= 0
    AND circulating_supply >= 0 AND total_supply >= 0
