coalesce(round(try_cast(avg(current_price)::VARCHAR AS DECIMAL(38, 20)), 3)::DOUBLE, avg(current_price))
