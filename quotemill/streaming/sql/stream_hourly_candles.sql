WITH $snapshot_records
SELECT id, to_timestamp(epoch_us(instant) // 3600000000 * 3600) AS hour_start,
    first(current_price ORDER BY instant, current_price DESC) AS open_price,
    max(current_price) AS high_price, min(current_price) AS low_price,
    first(current_price ORDER BY instant DESC, current_price DESC) AS close_price,
    count(*) AS record_count
FROM records WHERE is_valid AND id IS NOT NULL AND instant IS NOT NULL AND current_price > 0
GROUP BY ALL
