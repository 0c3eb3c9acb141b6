observations AS (SELECT 0 AS period, name AS asset, * FROM market_history),
$period_leaderboards
