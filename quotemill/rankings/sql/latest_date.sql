SELECT max(updated_date) AS latest_date FROM market_history
