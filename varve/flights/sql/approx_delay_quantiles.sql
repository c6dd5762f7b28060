-- uses: flights_fact
SELECT icao_origem, len(delays) AS rated_legs,
       delays[ceil(0.50 * rated_legs)::BIGINT] AS p50,
       delays[ceil(0.90 * rated_legs)::BIGINT] AS p90,
       delays[ceil(0.99 * rated_legs)::BIGINT] AS p99
FROM (
    SELECT icao_origem, list(atraso_partida_min ORDER BY atraso_partida_min) AS delays
    FROM flights_fact
    WHERE atraso_partida_min IS NOT NULL
    GROUP BY ALL
)
