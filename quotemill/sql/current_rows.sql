SELECT name, current_price, market_cap, market_cap_rank, updated_date, total_volume
FROM market_history WHERE updated_date = (SELECT max(updated_date) FROM market_history)
