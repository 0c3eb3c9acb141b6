WITH RECURSIVE assets AS (
    SELECT DISTINCT id, nullif(lower(trim(name, ' ')), '') AS name,
        nullif(lower(trim(symbol, ' ')), '') AS symbol
    FROM market_snapshots WHERE id IS NOT NULL
),
links AS (
    SELECT a.id, b.id AS peer FROM assets a JOIN assets b USING (name)
    UNION
    SELECT a.id, b.id FROM assets a JOIN assets b USING (symbol)
),
reached AS (
    SELECT id, id AS peer FROM assets
    UNION
    SELECT r.id, l.peer FROM reached r JOIN links l ON l.id = r.peer
)
SELECT id, min(peer) AS group_id, count(*) AS group_size FROM reached GROUP BY id
