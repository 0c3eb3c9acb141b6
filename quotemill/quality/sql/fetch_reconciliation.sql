WITH loaded AS (SELECT source_file, count(*) AS records FROM market_snapshots GROUP BY ALL)
SELECT fetch_id, source_file, feed, coalesce(records, 0) AS record_count,
    CASE WHEN fetch_id IS NULL THEN 'unlogged'
        WHEN status_code IS DISTINCT FROM 200 THEN 'failed'
        WHEN records IS NULL THEN 'missing'
        ELSE 'loaded' END AS outcome
FROM (SELECT DISTINCT * FROM fetch_log) FULL JOIN loaded USING (source_file)
