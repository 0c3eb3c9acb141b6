SELECT source_file, id, last_updated,
    current_price, market_cap, total_volume, circulating_supply, total_supply
FROM market_snapshots WHERE total_volume < market_cap
