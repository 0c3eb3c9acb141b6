WITH verdicts AS (
    SELECT updated_date, id,
        unnest(['cap_mismatch', 'price_outside_range', 'price_above_ath', 'supply_above_total'])
            AS rule_name,
        unnest([
            abs(current_price * circulating_supply - market_cap) > market_cap::DOUBLE * 0.01,
            CASE WHEN NOT isnan(low_24h) AND NOT isnan(high_24h)
                THEN current_price < low_24h OR current_price > high_24h END,
            CASE WHEN NOT isnan(ath) THEN current_price > ath END,
            circulating_supply > total_supply
        ]) AS violated
    FROM market_history
)
SELECT updated_date, rule_name, count(violated) AS checked_rows,
    count(*) FILTER (violated) AS violating_rows,
    count(DISTINCT id) FILTER (violated) AS violating_assets
FROM verdicts GROUP BY ALL
