WITH $price_series,
paired AS (
    SELECT id, log_return AS y, median(log_return) OVER (PARTITION BY updated_date) AS x FROM returns
)
SELECT id, count(*) AS return_count,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN pow(corr(y, x), 2) END AS r_squared
FROM paired GROUP BY id HAVING count(*) >= 10
