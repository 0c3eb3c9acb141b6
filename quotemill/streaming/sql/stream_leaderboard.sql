WITH $snapshot_records,
observations AS (
    SELECT 0 AS period, name AS asset, current_price, market_cap, total_volume FROM market_history
    UNION ALL
    SELECT 0, name, current_price, market_cap, total_volume FROM records WHERE is_valid
),
$period_leaderboards
SELECT asset AS name, $standing_fields FROM leaderboard
