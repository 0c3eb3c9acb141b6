WITH listed AS (
    SELECT name, current_price, market_cap, total_volume, updated_date,
        $volume_ratio AS vol_market_ratio
    FROM market_history WHERE total_volume <> 0 AND market_cap <> 0
)
SELECT *, rank() OVER (ORDER BY vol_market_ratio DESC) AS ratio_position FROM listed
