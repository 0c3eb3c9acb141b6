SELECT updated_date, count(name) AS coin_count FROM market_history GROUP BY ALL
