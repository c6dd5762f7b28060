-- uses: flights_bronze_load
SELECT * FROM flight_legs
WHERE regexp_extract(_arquivo_origem, '^VRA_[0-9]+') NOT IN (
    SELECT regexp_extract(_arquivo_origem, '^VRA_[0-9]+') AS file_month FROM flights_bronze_load WHERE file_month <> ''
)
UNION ALL
SELECT * FROM flights_bronze_load
