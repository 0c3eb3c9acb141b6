WITH $price_series,
moves AS (
    SELECT *, close_price / previous_close - 1 AS daily_return,
        CASE WHEN daily_return > 0 THEN 'gainer' ELSE 'loser' END AS side
    FROM returns WHERE daily_return <> 0
)
SELECT updated_date, side,
    row_number() OVER (PARTITION BY updated_date, side ORDER BY abs(daily_return) DESC, id)::INT
        AS list_position,
    id, previous_close, close_price, daily_return
FROM moves QUALIFY list_position <= 10
