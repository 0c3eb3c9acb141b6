WITH $snapshot_records,
ranges AS (
    SELECT id, min(current_price) AS stored_low, max(current_price) AS stored_high
    FROM market_history WHERE current_price > 0 AND isfinite(current_price) GROUP BY id
)
SELECT source_file, id, instant AS last_updated, current_price, stored_low, stored_high,
    CASE WHEN current_price > stored_high THEN 'up' ELSE 'down' END AS direction
FROM records JOIN ranges USING (id)
WHERE is_valid AND instant IS NOT NULL AND current_price > 0
    AND current_price NOT BETWEEN stored_low AND stored_high
