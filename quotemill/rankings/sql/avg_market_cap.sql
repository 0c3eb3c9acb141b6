SELECT name, avg(market_cap) AS avg_market_cap FROM market_history GROUP BY ALL
