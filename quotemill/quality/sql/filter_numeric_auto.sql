WITH picked AS (
    SELECT source_file, id, last_updated, ath, atl, circulating_supply, current_price,
        fully_diluted_valuation, high_24h, low_24h, market_cap, market_cap_rank, max_supply,
        total_supply, total_volume
    FROM market_snapshots
)
SELECT * FROM picked WHERE COLUMNS(* EXCLUDE (source_file, id, last_updated)) >= 0
