WITH $price_series,
averages AS (
    SELECT id, updated_date, close_price,
        CASE WHEN count(*) OVER one_week >= 4 THEN avg(close_price) OVER one_week END AS short_avg,
        CASE WHEN count(*) OVER four_weeks >= 14 THEN avg(close_price) OVER four_weeks END AS long_avg
    FROM closes
    WINDOW one_week AS (PARTITION BY id ORDER BY updated_date RANGE INTERVAL 6 DAY PRECEDING),
        four_weeks AS (PARTITION BY id ORDER BY updated_date RANGE INTERVAL 27 DAY PRECEDING)
),
trends AS (
    SELECT *, CASE WHEN short_avg > 1.001 * long_avg THEN 'up'
        WHEN short_avg < 0.999 * long_avg THEN 'down'
        WHEN short_avg + long_avg IS NOT NULL THEN 'flat' END AS trend
    FROM averages
)
SELECT *, coalesce(trend <> lag(trend) OVER (PARTITION BY id ORDER BY updated_date), false)
    AS trend_changed
FROM trends
