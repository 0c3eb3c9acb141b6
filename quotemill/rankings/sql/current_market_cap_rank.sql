SELECT *, rank() OVER (ORDER BY market_cap DESC)::INT AS current_market_cap_rank
FROM ($current_rows)
