WITH observations AS (
    SELECT period, name AS asset, current_price, market_cap, total_volume
    FROM (SELECT DISTINCT updated_date AS period FROM market_history)
    JOIN market_history ON updated_date <= period
),
$period_leaderboards
SELECT period AS as_of_date, asset AS name, $standing_fields FROM leaderboard
