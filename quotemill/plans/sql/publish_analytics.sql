WITH $history_leaderboard,
latest AS ($current_rows)
SELECT 'curr_top_price' AS table_name, name, updated_date, current_price AS metric,
    rank() OVER (ORDER BY current_price DESC)::INT AS metric_rank
FROM latest
UNION ALL SELECT 'curr_top_market', name, updated_date, market_cap, NULL FROM latest
UNION ALL SELECT 'avg_market_cap', asset, NULL, avg_market_cap, avg_market_cap_rank FROM ranked
UNION ALL SELECT 'avg_price', asset, NULL, average_price, avg_price_rank FROM ranked
UNION ALL
SELECT 'vol_market_ratio', asset, NULL, vol_market_ratio, vol_market_rank
FROM ranked WHERE vol_market_ratio IS NOT NULL
UNION ALL
SELECT 'top_performing_assets', asset, NULL, top_performing_score, top_performing_rank
FROM leaderboard
