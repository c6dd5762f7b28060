-- uses: flights_fact
-- Every fully known leg with the best of all legs that could be its inbound, if any.
WITH legs AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id
    FROM flights_fact
    WHERE atraso_partida_min IS NOT NULL AND atraso_chegada_min IS NOT NULL
      AND icao_empresa <> '' AND numero_voo <> '' AND icao_origem <> '' AND icao_destino <> ''
)
SELECT DISTINCT ON (leg.id)
       leg.id, leg.icao_empresa, leg.icao_origem, leg.atraso_partida_min AS delay, inbound.id AS inbound_id,
       inbound.atraso_partida_min AS inbound_departure_delay, inbound.atraso_chegada_min AS inbound_arrival_delay
FROM legs AS leg
LEFT JOIN legs AS inbound
       ON inbound.icao_empresa = leg.icao_empresa AND inbound.numero_voo = leg.numero_voo
      AND inbound.icao_destino = leg.icao_origem AND inbound.partida_prevista < leg.partida_prevista
      AND inbound.chegada_prevista BETWEEN leg.partida_prevista - INTERVAL 180 MINUTE AND leg.partida_prevista
ORDER BY leg.id, inbound.chegada_prevista DESC, inbound.atraso_chegada_min DESC, inbound.atraso_partida_min DESC,
         inbound.partida_prevista DESC, inbound.icao_origem DESC
