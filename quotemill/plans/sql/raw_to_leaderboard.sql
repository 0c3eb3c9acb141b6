WITH $snapshot_records,
$merged_records,
observations AS (SELECT 0 AS period, name AS asset, * FROM merged WHERE is_valid),
$period_leaderboards
$full_leaderboard
