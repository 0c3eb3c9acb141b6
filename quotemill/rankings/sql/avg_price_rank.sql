WITH $history_leaderboard
SELECT asset AS name, average_price, avg_price_rank FROM ranked
