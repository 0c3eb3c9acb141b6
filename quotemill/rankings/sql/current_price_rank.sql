SELECT *, rank() OVER (ORDER BY current_price DESC)::INT AS current_price_rank
FROM ($current_rows)
