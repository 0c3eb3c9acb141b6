SELECT * FROM market_history
