-- From `records`: repeats merged within each file, and across all files.
file_merged AS (
    SELECT source_file, id, symbol, name, image, roi, $numeric_fields,
        ath_date AS ath_text, atl_date AS atl_text, ath_instant, atl_instant,
        avg_7d, max_7d, low_7d, updated_date, is_valid,
        max(instant) AS instant, count(*) AS copies
    FROM records WHERE is_readable GROUP BY ALL
),
merged AS (
    SELECT * EXCLUDE (source_file, instant, copies, ath_instant, atl_instant),
        ath_instant AS ath_date, atl_instant AS atl_date,
        max(instant) AS last_updated, sum(copies)::BIGINT AS copies
    FROM file_merged GROUP BY ALL
)
