-- From `observations` (period, asset and the figures): one leaderboard per period.
-- Numbers are rounded by way of their decimal text, so that a half goes up as it is written.
measures AS (
    SELECT period, asset, avg(market_cap) AS avg_market_cap,
        $mean_price AS average_price,
        max(ratio) AS vol_market_ratio,
        max([ratio, total_volume]) FILTER (ratio IS NOT NULL)[2] AS total_volume
    FROM (
        SELECT *, CASE WHEN total_volume <> 0 AND market_cap <> 0 THEN $volume_ratio END AS ratio
        FROM observations
    )
    GROUP BY period, asset
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY period ORDER BY avg_market_cap DESC)::INT AS avg_market_cap_rank,
        rank() OVER (PARTITION BY period ORDER BY average_price DESC)::INT AS avg_price_rank,
        rank() OVER (PARTITION BY period ORDER BY vol_market_ratio DESC NULLS LAST)::INT
            AS vol_market_rank
    FROM measures
),
scored AS (
    SELECT *, round(0.4 * avg_market_cap_rank + 0.4 * avg_price_rank + 0.2 * vol_market_rank)::DOUBLE
        AS top_performing_score
    FROM ranked WHERE asset IS NOT NULL AND vol_market_ratio IS NOT NULL
),
leaderboard AS (
    SELECT *,
        rank() OVER (PARTITION BY period ORDER BY top_performing_score)::INT AS top_performing_rank
    FROM scored
)
