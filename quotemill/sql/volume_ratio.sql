round((total_volume / market_cap)::VARCHAR::DECIMAL(38, 22), 5)::DOUBLE
