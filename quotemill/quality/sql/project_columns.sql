SELECT id, name, $numeric_fields, ath_date, atl_date, last_updated FROM market_snapshots
