SELECT asset AS name, avg_market_cap, avg_market_cap_rank, average_price, avg_price_rank,
    total_volume, vol_market_ratio, vol_market_rank, top_performing_score, top_performing_rank
FROM leaderboard
