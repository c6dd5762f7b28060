-- uses: flights_null_counts
WITH texts AS (
    SELECT column_name, count(*) FILTER (text = 'null') AS null_texts,
           count(*) FILTER (text LIKE '%.%') AS with_fraction
    FROM flight_legs UNPIVOT (text FOR column_name IN (partida_prevista, partida_real, chegada_prevista, chegada_real))
    GROUP BY ALL
)
SELECT column_name, bronze.row_count, bronze.null_count AS real_nulls,
       ifnull(texts.null_texts, 0) AS null_texts, ifnull(texts.with_fraction, 0) AS with_fraction,
       silver.null_count - bronze.null_count - ifnull(texts.null_texts, 0) AS unreadable
FROM (FROM flights_null_counts WHERE layer = 'bronze' AND data_type = 'string') AS bronze
JOIN (FROM flights_null_counts WHERE layer = 'silver' AND data_type = 'timestamp_ntz') AS silver USING (column_name)
LEFT JOIN texts USING (column_name)
