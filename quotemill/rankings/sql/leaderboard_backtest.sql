WITH cut AS (SELECT max(updated_date) - 14 AS day FROM market_history),
observations AS (
    SELECT 0 AS period, id AS asset, * FROM market_history
    WHERE id IS NOT NULL AND updated_date <= (SELECT day FROM cut)
),
$period_leaderboards,
$price_series,
later AS (
    SELECT a.id AS asset, b.close_price / a.close_price - 1 AS gain
    FROM closes a JOIN closes b ON a.id = b.id AND b.updated_date = a.updated_date + 14
    WHERE a.updated_date = (SELECT day FROM cut)
)
SELECT (1 + 10 * (top_performing_rank - 1) // (SELECT count(*) FROM leaderboard))::INT AS decile,
    count(*) AS asset_count, count(gain) AS priced_count,
    avg(gain) AS mean_return, median(gain) AS median_return
FROM leaderboard LEFT JOIN later USING (asset) GROUP BY decile
