WITH files AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM landed_files)
SELECT file_name, strlen(body) AS byte_count,
    CASE WHEN NOT regexp_matches(body, '[^ \t\r\n]') THEN 'blank'
        WHEN document IS NULL THEN 'malformed'
        WHEN json_type(document) IN ('ARRAY', 'OBJECT') THEN lower(json_type(document))
        ELSE 'scalar' END AS shape,
    CASE shape WHEN 'array' THEN json_array_length(document) WHEN 'object' THEN 1 ELSE 0 END::BIGINT
        AS record_count,
    nullif(min(file_name) OVER (PARTITION BY body), file_name) AS copy_of
FROM files
