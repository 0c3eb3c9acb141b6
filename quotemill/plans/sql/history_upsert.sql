WITH $snapshot_records,
stored AS (
    SELECT id, last_updated, updated_date, current_price, market_cap, total_volume FROM market_history
),
winners AS (
    SELECT id, instant AS last_updated, updated_date, current_price, market_cap, total_volume
    FROM records WHERE is_valid AND id IS NOT NULL AND instant IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, instant
        ORDER BY fetched DESC NULLS LAST, current_price DESC, market_cap DESC, total_volume DESC,
            updated_date DESC
    ) = 1
)
SELECT *, 'kept' AS action FROM stored ANTI JOIN winners USING (id, last_updated)
UNION ALL SELECT *, 'replaced' FROM winners SEMI JOIN stored USING (id, last_updated)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN stored USING (id, last_updated)
