SELECT icao_origem, icao_destino, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM flight_legs
WHERE icao_origem <> '' AND icao_destino <> ''
GROUP BY icao_origem, icao_destino
QUALIFY estimated_rows >= 0.002 * total_rows
