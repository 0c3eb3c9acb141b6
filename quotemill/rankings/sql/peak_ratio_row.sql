WITH $history_leaderboard
SELECT asset AS name, vol_market_ratio, total_volume FROM measures WHERE vol_market_ratio IS NOT NULL
