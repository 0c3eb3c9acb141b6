WITH $price_series,
shares AS (
    SELECT updated_date, id, market_cap, market_cap / sum(market_cap) OVER w AS raw_weight,
        count(*) OVER w AS n, row_number() OVER (w ORDER BY market_cap DESC, id DESC) - 1 AS larger,
        sum(market_cap) OVER (w ORDER BY market_cap, id) AS rest
    FROM closes WHERE market_cap > 0 WINDOW w AS (PARTITION BY updated_date)
),
-- The largest asset that fits under the ceiling once all larger ones are capped sets the factor.
factors AS (
    SELECT updated_date, arg_min((10 - larger) / 10 / rest, larger) AS factor
    FROM shares WHERE market_cap * (10 - larger) <= rest GROUP BY ALL
)
SELECT updated_date, id, raw_weight,
    CASE WHEN n < 10 THEN 1 / n ELSE least(0.1, market_cap * factor) END AS capped_weight
FROM shares LEFT JOIN factors USING (updated_date)
