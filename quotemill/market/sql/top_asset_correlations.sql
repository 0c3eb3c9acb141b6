WITH $price_series,
largest AS (
    SELECT id FROM priced WHERE updated_date IS NOT NULL
    GROUP BY id ORDER BY avg(market_cap) DESC, id LIMIT 100
),
chosen AS (SELECT id, updated_date, log_return AS r FROM returns JOIN largest USING (id))
SELECT a.id AS id_a, b.id AS id_b, count(*) AS common_days,
    CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM chosen a JOIN chosen b ON a.updated_date = b.updated_date AND a.id < b.id
GROUP BY ALL HAVING count(*) >= 10
