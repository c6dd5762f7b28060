-- uses: flights_bronze_load
WITH landed AS (
    SELECT * EXCLUDE (_arquivo_origem, _ingerido_em), regexp_extract(_arquivo_origem, '^VRA_([0-9]+)', 1) AS file_month
    FROM flights_bronze_load
    WHERE file_month <> ''
), stored AS (
    SELECT * EXCLUDE (_arquivo_origem, _ingerido_em), regexp_extract(_arquivo_origem, '^VRA_([0-9]+)', 1) AS file_month
    FROM flight_legs
), effects AS (
    SELECT file_month, 'added' AS effect FROM (FROM landed EXCEPT ALL FROM stored)
    UNION ALL
    SELECT file_month, 'removed' FROM (FROM stored EXCEPT ALL FROM landed) SEMI JOIN landed USING (file_month)
    UNION ALL
    SELECT file_month, 'unchanged' FROM (FROM landed INTERSECT ALL FROM stored)
)
SELECT file_month, count(*) FILTER (effect = 'added') AS added, count(*) FILTER (effect = 'removed') AS removed,
       count(*) FILTER (effect = 'unchanged') AS unchanged
FROM effects
GROUP BY ALL
