WITH $history_leaderboard
SELECT asset AS name, avg_market_cap, average_price, vol_market_ratio
FROM scored s
WHERE NOT EXISTS (
    SELECT 1 FROM scored o
    WHERE o.avg_market_cap >= s.avg_market_cap AND o.average_price >= s.average_price
        AND o.vol_market_ratio >= s.vol_market_ratio
        AND (o.avg_market_cap > s.avg_market_cap OR o.average_price > s.average_price
            OR o.vol_market_ratio > s.vol_market_ratio)
)
