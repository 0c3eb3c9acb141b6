SELECT id, total_volume, market_cap,
    CASE WHEN market_cap < 0 THEN 0
        WHEN NOT isfinite(total_volume) THEN total_volume
        ELSE $volume_ratio END AS vol_market_ratio
FROM market_snapshots WHERE total_volume <> 0 AND market_cap <> 0
