WITH $snapshot_records,
faults AS (
    SELECT *,
        ['current_price', 'market_cap', 'total_volume', 'circulating_supply', 'total_supply'] AS names,
        [current_price, market_cap, total_volume, circulating_supply, total_supply] AS figures,
        names[list_position(list_transform(figures, lambda x: x IS NULL OR isnan(x)), true)] AS missing,
        names[list_position(list_transform(figures, lambda x: x < 0), true)] AS negative
    FROM records WHERE NOT is_valid
)
SELECT source_file, id, last_updated, current_price, market_cap, total_volume,
    CASE WHEN NOT is_readable THEN 'bad_time'
        WHEN missing IS NOT NULL THEN 'missing_value'
        WHEN negative IS NOT NULL THEN 'negative_value'
        ELSE 'volume_not_below_cap' END AS reason,
    CASE WHEN NOT is_readable THEN 'last_updated'
        ELSE coalesce(missing, negative, 'total_volume') END AS failed_column
FROM faults
