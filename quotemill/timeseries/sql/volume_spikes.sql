WITH $price_series
SELECT c.id, c.updated_date, c.total_volume, median(p.total_volume) AS usual_volume,
    c.total_volume / usual_volume AS spike_factor
FROM closes c JOIN closes p ON p.id = c.id AND c.updated_date - p.updated_date BETWEEN 1 AND 14
GROUP BY c.id, c.updated_date, c.total_volume
HAVING count(*) >= 7 AND usual_volume > 0 AND c.total_volume >= 5 * usual_volume
