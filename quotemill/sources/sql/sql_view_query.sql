SELECT updated_date, sum(h.total_volume) AS total_volume, sum(h.market_cap)::BIGINT AS market_cap,
    sum(h.total_volume) / sum(h.market_cap) AS turnover
FROM market_history h GROUP BY updated_date
