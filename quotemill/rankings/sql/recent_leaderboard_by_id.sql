WITH observations AS (
    SELECT 0 AS period, id AS asset, * FROM market_history
    WHERE id IS NOT NULL AND updated_date >= (SELECT max(updated_date) - 6 FROM market_history)
),
$period_leaderboards,
stable_first AS (
    SELECT asset AS id, avg_market_cap_rank, avg_price_rank,
        rank() OVER (ORDER BY vol_market_ratio)::INT AS vol_market_rank
    FROM scored
),
rescored AS (
    SELECT *, round(0.4 * avg_market_cap_rank + 0.4 * avg_price_rank + 0.2 * vol_market_rank)::DOUBLE
        AS top_performing_score
    FROM stable_first
)
SELECT *, rank() OVER (ORDER BY top_performing_score)::INT AS top_performing_rank FROM rescored
