WITH $history_leaderboard
SELECT asset AS name, vol_market_ratio, total_volume, vol_market_rank
FROM ranked WHERE vol_market_ratio IS NOT NULL
