SELECT source_file, id, last_updated,
    current_price, market_cap, total_volume, circulating_supply, total_supply
FROM market_snapshots
WHERE NOT isnan(current_price) AND market_cap IS NOT NULL AND NOT isnan(total_volume)
    AND NOT isnan(circulating_supply) AND NOT isnan(total_supply)
