WITH $history_leaderboard
SELECT asset AS name, average_price FROM measures
