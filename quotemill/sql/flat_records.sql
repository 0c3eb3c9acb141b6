SELECT source_file AS file_name, * EXCLUDE (source_file, roi, sparkline_in_7d),
    roi.currency AS roi_currency, roi.percentage AS roi_percentage, roi.times AS roi_times,
    sparkline_in_7d.price AS sparkline_prices
FROM raw
