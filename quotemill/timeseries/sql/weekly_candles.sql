WITH $price_series
SELECT id, date_trunc('week', make_timestamp(epoch_us(last_updated)))::DATE AS week_start,
    arg_min(price, last_updated) AS open_price, max(price) AS high_price, min(price) AS low_price,
    arg_max(price, last_updated) AS close_price, count(*) AS quote_count
FROM quotes GROUP BY ALL
