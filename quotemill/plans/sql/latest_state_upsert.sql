WITH $snapshot_records,
stored AS (
    SELECT id, max({last_updated: last_updated, current_price: current_price,
        market_cap: market_cap, total_volume: total_volume}) AS before
    FROM market_history WHERE id IS NOT NULL AND last_updated IS NOT NULL GROUP BY id
),
incoming AS (
    SELECT id, max({last_updated: instant, current_price: current_price,
        market_cap: market_cap, total_volume: total_volume}) AS arrived
    FROM records WHERE is_valid AND id IS NOT NULL AND instant IS NOT NULL GROUP BY id
),
decided AS (
    SELECT *, CASE WHEN before IS NULL THEN 'inserted'
        WHEN arrived.last_updated > before.last_updated THEN 'updated' ELSE 'kept' END AS action
    FROM stored FULL JOIN incoming USING (id)
)
SELECT id, unnest(CASE WHEN action = 'kept' THEN before ELSE arrived END), action FROM decided
