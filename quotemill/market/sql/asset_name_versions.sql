WITH sightings AS (
    SELECT id, last_updated AS valid_from, max(h.name) AS name FROM market_history h
    WHERE id IS NOT NULL AND h.name IS NOT NULL AND last_updated IS NOT NULL GROUP BY ALL
),
changes AS (
    SELECT * FROM sightings
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT id, (row_number() OVER w)::INT AS version_number, name, valid_from,
    lead(valid_from) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY id ORDER BY valid_from)
