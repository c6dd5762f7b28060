-- uses: flights_silver_load
SELECT icao_empresa, numero_voo, icao_origem, icao_destino, partida_prevista, partida_prevista_data,
       partida_prevista_hora, atraso_partida_min, atraso_chegada_min, minutos_recuperados, situacao_voo
FROM flights_silver_load
ORDER BY partida_prevista NULLS FIRST, icao_empresa NULLS FIRST, numero_voo NULLS FIRST, icao_origem NULLS FIRST,
         icao_destino NULLS FIRST, atraso_partida_min NULLS FIRST, atraso_chegada_min NULLS FIRST,
         minutos_recuperados NULLS FIRST, situacao_voo NULLS FIRST
LIMIT 5
