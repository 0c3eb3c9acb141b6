WITH $history_leaderboard
SELECT asset AS name, avg_market_cap_rank, avg_price_rank, vol_market_rank, top_performing_score
FROM scored
