WITH uses AS (
    SELECT name, id, market_cap, avg(market_cap) OVER (PARTITION BY name, id) AS own_mean
    FROM market_history WHERE id IS NOT NULL AND name IS NOT NULL
)
SELECT name, count(DISTINCT id) AS id_count, count(*) AS row_count, avg(market_cap) AS merged_avg_cap,
    first(id ORDER BY own_mean DESC, id) AS leading_id, max(own_mean) AS leading_avg_cap
FROM uses GROUP BY name HAVING id_count > 1
