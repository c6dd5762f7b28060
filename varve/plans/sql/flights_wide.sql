-- uses: flights_fact, airport_dimension
WITH origins (icao_origem, nome_aeroporto_origem, municipio_origem, uf_origem, pais_origem) AS (FROM airport_dimension),
     destinations (icao_destino, nome_aeroporto_destino, municipio_destino, uf_destino, pais_destino)
         AS (FROM airport_dimension)
SELECT icao_empresa, nome_companhia, numero_voo, codigo_di, descricao_di, codigo_tipo_linha, descricao_tipo_linha,
       escopo_voo, icao_origem, nome_aeroporto_origem, municipio_origem, uf_origem, pais_origem,
       icao_destino, nome_aeroporto_destino, municipio_destino, uf_destino, pais_destino,
       rota AS rota_icao,
       ifnull(municipio_origem, icao_origem) || ' - ' || ifnull(municipio_destino, icao_destino) AS rota_municipios,
       partida_prevista, partida_prevista_data, partida_prevista_hora, hora_partida_prevista, dia_semana,
       mes_referencia, partida_real, chegada_prevista, chegada_real,
       atraso_partida_min, atraso_chegada_min, minutos_recuperados, atraso_fora_de_faixa,
       partida_pontual, chegada_pontual, situacao_voo, voo_realizado, voo_cancelado
FROM flights_fact LEFT JOIN origins USING (icao_origem) LEFT JOIN destinations USING (icao_destino)
