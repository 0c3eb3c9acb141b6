files AS (SELECT * FROM landed_files WHERE file_name LIKE '%.json' ORDER BY file_name DESC LIMIT 1)
