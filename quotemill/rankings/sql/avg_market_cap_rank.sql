WITH $history_leaderboard
SELECT asset AS name, avg_market_cap, avg_market_cap_rank FROM ranked
