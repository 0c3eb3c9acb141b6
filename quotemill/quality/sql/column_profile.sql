WITH $snapshot_records,
numbers AS (SELECT fetched::DATE AS fetch_date, $numeric_fields FROM records),
doubles AS (SELECT fetch_date, COLUMNS(* EXCLUDE fetch_date)::DOUBLE FROM numbers)
SELECT fetch_date, column_name, count(*) AS row_count,
    count(*) FILTER (x IS NULL) AS null_count, count(*) FILTER (isnan(x)) AS nan_count,
    count(*) FILTER (x = 0) AS zero_count, count(*) FILTER (x < 0) AS negative_count,
    min(x) FILTER (isfinite(x)) AS min_value, max(x) FILTER (isfinite(x)) AS max_value,
    avg(x) FILTER (isfinite(x)) AS mean_value
FROM doubles UNPIVOT INCLUDE NULLS (x FOR column_name IN ($numeric_fields))
GROUP BY ALL
