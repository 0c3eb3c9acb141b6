WITH tiers AS (
    SELECT *, date_trunc('month', updated_date)::DATE AS month_start,
        length(market_cap::VARCHAR)::INT AS cap_digits
    FROM market_history WHERE updated_date IS NOT NULL AND market_cap > 0
)
SELECT ['month_tier', 'month', 'tier', 'all'][grouping(month_start, cap_digits) + 1] AS grain,
    month_start, cap_digits, count(*) AS row_count, count(DISTINCT id) AS asset_count,
    avg(total_volume / market_cap) AS mean_ratio,
    count(*) FILTER (total_volume = 0) AS zero_volume_rows
FROM tiers GROUP BY CUBE (month_start, cap_digits)
