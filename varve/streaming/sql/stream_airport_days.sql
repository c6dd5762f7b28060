-- uses: flights_fact
SELECT icao_origem, partida_prevista_data,
       count(*) AS voos, count(*) FILTER (voo_cancelado) AS cancelados,
       count(atraso_partida_min) AS avaliados, count(*) FILTER (atraso_partida_min > 15) AS atrasados,
       avg(atraso_partida_min) AS atraso_medio_min, max(atraso_partida_min) AS atraso_maximo_min
FROM flights_fact
WHERE icao_origem <> '' AND partida_prevista IS NOT NULL
GROUP BY ALL
