SELECT source_file, id, last_updated,
    roi.currency AS roi_currency, roi.percentage AS roi_percentage, roi.times AS roi_times,
    sparkline_in_7d.price AS sparkline_prices
FROM market_snapshots
