WITH $history_leaderboard,
fifths AS (SELECT a, b, 5 - a - b AS c FROM range(6) x(a) JOIN range(6) y(b) ON a + b <= 5),
trials AS (
    SELECT asset, a, b, rank() OVER (
        PARTITION BY a, b
        ORDER BY round((a * avg_market_cap_rank + b * avg_price_rank + c * vol_market_rank) / 5)
    )::INT AS place
    FROM scored, fifths
)
SELECT asset AS name, max(place) FILTER (a = 2 AND b = 2) AS default_rank,
    min(place) AS best_rank, max(place) AS worst_rank, avg(place) AS mean_rank
FROM trials GROUP BY ALL
