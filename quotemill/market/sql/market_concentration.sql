WITH $price_series,
shares AS (
    SELECT updated_date, market_cap, market_cap / sum(market_cap) OVER w AS share,
        count(*) OVER w AS n, row_number() OVER (w ORDER BY market_cap DESC) AS place
    FROM closes WHERE market_cap > 0 WINDOW w AS (PARTITION BY updated_date)
)
SELECT updated_date, count(*) AS asset_count, sum(market_cap)::BIGINT AS total_cap,
    max(share) AS top1_share, sum(share) FILTER (place <= 10) AS top10_share,
    sum(share * share) AS hhi, sum(share * (n + 1 - 2 * place) / n) AS gini
FROM shares GROUP BY ALL
