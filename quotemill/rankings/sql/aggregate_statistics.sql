WITH $history_leaderboard
SELECT asset AS name, avg_market_cap, average_price, avg_market_cap_rank, avg_price_rank FROM ranked
