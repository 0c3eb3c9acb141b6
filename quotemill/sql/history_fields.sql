id, name, $numeric_fields,
ath_date, atl_date, last_updated, avg_7d, max_7d, low_7d, updated_date
