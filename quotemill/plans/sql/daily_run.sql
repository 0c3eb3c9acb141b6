WITH $newest_file,
$landed_records,
$typed_records,
$merged_records,
observations AS (
    SELECT 0 AS period, name AS asset, current_price, market_cap, total_volume FROM market_history
    UNION ALL
    SELECT 0, name, current_price, market_cap, total_volume FROM merged WHERE is_valid
),
$period_leaderboards
$full_leaderboard
