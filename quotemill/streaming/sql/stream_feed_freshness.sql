WITH $snapshot_records,
lags AS (
    SELECT fetch_id, feed, (epoch_us(requested_at) - epoch_us(instant)) / 1e6 AS lag_seconds
    FROM (SELECT DISTINCT * FROM fetch_log) JOIN records USING (source_file)
)
SELECT fetch_id, feed, count(*) AS record_count, count(*) - count(lag_seconds) AS undated_count,
    count(*) FILTER (lag_seconds > 3600) AS stale_count, max(lag_seconds) AS max_lag_seconds
FROM lags GROUP BY ALL
