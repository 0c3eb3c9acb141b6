WITH $price_series,
runs AS (
    SELECT *, max(updated_date) OVER (PARTITION BY id) AS last_date,
        row_number() OVER (PARTITION BY id ORDER BY updated_date)
            - row_number() OVER (PARTITION BY id, close_price ORDER BY updated_date) AS run
    FROM closes
)
SELECT id, min(updated_date) AS spell_start, max(updated_date) AS spell_end, count(*) AS close_count,
    close_price AS price, spell_end = last_date AS is_ongoing
FROM runs GROUP BY id, close_price, run, last_date HAVING count(*) >= 3
