WITH $snapshot_records,
observations AS (
    SELECT name, current_price, market_cap, false AS is_new FROM market_history
    UNION ALL
    SELECT name, current_price, market_cap, true FROM records WHERE is_valid
)
SELECT name, count(*) FILTER (NOT is_new) AS stored_rows, count(*) FILTER (is_new) AS new_rows,
    avg(market_cap) AS avg_market_cap,
    $mean_price AS average_price
FROM observations GROUP BY name
