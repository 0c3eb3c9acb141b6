SELECT id, updated_date, last_updated, name, current_price, market_cap, total_volume
FROM market_history
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY updated_date DESC NULLS LAST, last_updated DESC NULLS LAST, name DESC NULLS LAST,
        current_price DESC, market_cap DESC, total_volume DESC
) = 1
