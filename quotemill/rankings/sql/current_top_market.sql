$current_rows
ORDER BY market_cap DESC
