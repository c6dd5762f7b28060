WITH files AS (
    SELECT 'vra' AS dataset, file_name, encode(string_agg(content || chr(10), '' ORDER BY line_no)) AS file_bytes,
           max(landed_at) AS landed_at
    FROM flight_csv_lines
    GROUP BY file_name
    UNION ALL
    SELECT 'referencias', file_name, file_bytes, landed_at FROM registry_files
)
SELECT dataset, file_name, octet_length(file_bytes) AS size_bytes, left(sha256(file_bytes), 16) AS sha256_16, landed_at,
       count(*) OVER () AS total_files, sum(octet_length(file_bytes)) OVER ()::BIGINT AS total_bytes
FROM files
