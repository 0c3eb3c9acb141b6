WITH documents AS (
    SELECT file_name, CASE WHEN json_valid(body) THEN body END::JSON AS document FROM landed_files
),
elements AS (
    SELECT file_name, unnest(
        CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') ELSE [document] END
    ) AS element
    FROM documents
),
provider AS (
    SELECT list(column_name) AS names FROM (DESCRIBE market_snapshots) WHERE column_name <> 'source_file'
),
named AS (
    SELECT file_name, element, names, unnest(list_distinct(json_keys(element) || names)) AS field_name
    FROM elements, provider WHERE json_type(element) = 'OBJECT'
),
fields AS (
    SELECT file_name, field_name, list_contains(names, field_name) AS declared,
        json_type(element, '/' || field_name) AS kind,
        try_cast(json_extract(element, '/' || field_name)::VARCHAR AS DOUBLE) AS number
    FROM named
)
SELECT field_name,
    CASE WHEN kind IS NULL THEN 'absent'
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN number IS NULL THEN lower(kind)
        WHEN number = floor(number) THEN 'whole'
        ELSE 'fraction' END AS json_type,
    declared, count(*) AS record_count, count(DISTINCT file_name) AS file_count,
    min(file_name) AS first_file
FROM fields GROUP BY ALL
