-- From `raw`: each record with its instants, dates, sparkline figures and validity.
parsed AS (
    SELECT *, sparkline_in_7d.price AS prices,
        list_transform([last_updated, ath_date, atl_date], lambda text:
            CASE WHEN regexp_matches(text, '^\d{4}-\d\d-\d\d') THEN try_cast(text AS TIMESTAMPTZ) END
        ) AS instants,
        try_strptime(right(source_file, 24), '%Y-%m-%d_%H-%M-%S.json') AS fetched
    FROM raw
),
records AS (
    SELECT *, instants[1] AS instant, instants[2] AS ath_instant, instants[3] AS atl_instant,
        CASE WHEN instant IS NOT NULL THEN try_cast(left(last_updated, 10) AS DATE) END
            AS updated_date,
        CASE WHEN len(prices) > 0 THEN list_reduce(prices, lambda a, b: a + b) / len(prices) END
            AS avg_7d,
        list_max(prices) AS max_7d,
        list_min(prices) AS low_7d,
        last_updated IS NULL OR instant IS NOT NULL AS is_readable,
        coalesce(
            is_readable AND total_volume < market_cap
            AND current_price >= 0 AND total_volume >= 0
            AND circulating_supply >= 0 AND total_supply >= 0
            -- Tested as text, because DuckDB may drop isnan on the word of Parquet statistics.
            AND concat(current_price, total_volume, circulating_supply, total_supply) NOT LIKE '%nan%',
            false) AS is_valid
    FROM parsed
)
