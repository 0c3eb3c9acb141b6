SELECT updated_date, sum(market_cap)::BIGINT AS total_market_cap FROM market_history GROUP BY ALL
