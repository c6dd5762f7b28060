WITH RECURSIVE routes AS (
    SELECT icao_origem, icao_destino, count(*) AS flown
    FROM flight_legs
    WHERE situacao_voo = 'REALIZADO' AND icao_origem <> '' AND icao_destino <> ''
    GROUP BY ALL
), busiest AS (
    SELECT icao_origem AS hub FROM routes GROUP BY hub ORDER BY sum(flown) DESC, hub LIMIT 1
), reached (icao_aeroporto, hops) USING KEY (icao_aeroporto) AS (
    SELECT hub, 0 FROM busiest
    UNION ALL
    SELECT DISTINCT icao_destino, hops + 1
    FROM reached JOIN routes ON icao_origem = icao_aeroporto
    WHERE icao_destino NOT IN (SELECT icao_aeroporto FROM recurring.reached)
)
SELECT icao_aeroporto, (SELECT hub FROM busiest) AS hub, hops
FROM (SELECT DISTINCT unnest([icao_origem, icao_destino]) AS icao_aeroporto FROM routes)
LEFT JOIN reached USING (icao_aeroporto)
