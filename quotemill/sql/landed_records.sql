-- From `files`: their records under the declared schema.
documents AS (
    SELECT file_name, CASE WHEN json_valid(body) THEN body ELSE '{}' END::JSON AS document
    FROM files WHERE regexp_matches(body, '[^ \t\r\n]')
),
elements AS (
    SELECT file_name, unnest(
        CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') ELSE [document] END
    ) AS element
    FROM documents
),
fields AS (SELECT file_name, element::MAP(VARCHAR, JSON) AS f FROM elements),
raw AS (
    SELECT file_name AS source_file,
        f['id'] ->> '$' AS id, f['symbol'] ->> '$' AS symbol,
        f['name'] ->> '$' AS name, f['image'] ->> '$' AS image,
        try_cast(f['current_price']::VARCHAR AS DOUBLE) AS current_price,
        try_cast(replace(f['market_cap']::VARCHAR, '.', '?') AS BIGINT) AS market_cap,
        try_cast(replace(f['market_cap_rank']::VARCHAR, '.', '?') AS BIGINT) AS market_cap_rank,
        try_cast(replace(f['fully_diluted_valuation']::VARCHAR, '.', '?') AS BIGINT)
            AS fully_diluted_valuation,
        try_cast(f['total_volume']::VARCHAR AS DOUBLE) AS total_volume,
        try_cast(f['high_24h']::VARCHAR AS DOUBLE) AS high_24h,
        try_cast(f['low_24h']::VARCHAR AS DOUBLE) AS low_24h,
        try_cast(f['price_change_24h']::VARCHAR AS DOUBLE) AS price_change_24h,
        try_cast(f['price_change_percentage_24h']::VARCHAR AS DOUBLE) AS price_change_percentage_24h,
        try_cast(f['market_cap_change_24h']::VARCHAR AS DOUBLE) AS market_cap_change_24h,
        try_cast(f['market_cap_change_percentage_24h']::VARCHAR AS DOUBLE)
            AS market_cap_change_percentage_24h,
        try_cast(f['circulating_supply']::VARCHAR AS DOUBLE) AS circulating_supply,
        try_cast(f['total_supply']::VARCHAR AS DOUBLE) AS total_supply,
        try_cast(f['max_supply']::VARCHAR AS DOUBLE) AS max_supply,
        try_cast(f['ath']::VARCHAR AS DOUBLE) AS ath,
        try_cast(f['ath_change_percentage']::VARCHAR AS DOUBLE) AS ath_change_percentage,
        try_cast(f['atl']::VARCHAR AS DOUBLE) AS atl,
        try_cast(f['atl_change_percentage']::VARCHAR AS DOUBLE) AS atl_change_percentage,
        f['ath_date'] ->> '$' AS ath_date, f['atl_date'] ->> '$' AS atl_date,
        f['last_updated'] ->> '$' AS last_updated,
        from_json(f['roi'], '{"currency": "VARCHAR", "percentage": "DOUBLE", "times": "DOUBLE"}') AS roi,
        from_json(f['sparkline_in_7d'], '{"price": ["DOUBLE"]}') AS sparkline_in_7d
    FROM fields
)
