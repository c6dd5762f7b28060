-- uses: flights_fact
SELECT icao_empresa, numero_voo, icao_origem, icao_destino, partida_prevista,
       count(*) AS reports, count(*) FILTER (voo_cancelado) AS cancelled_reports,
       min(atraso_partida_min) AS least_delay_min, max(atraso_partida_min) AS greatest_delay_min
FROM flights_fact
WHERE icao_empresa <> '' AND numero_voo <> '' AND icao_origem <> '' AND icao_destino <> ''
  AND partida_prevista IS NOT NULL
GROUP BY ALL
HAVING reports > 1
