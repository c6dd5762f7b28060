-- uses: flights_silver_load, carriers_silver_load
-- Each Silver row with the names of the nine rules and whether it passes each.
WITH flagged AS (
    SELECT *,
           EXISTS (FROM airports WHERE icao = icao_origem AND icao <> '') AS origem_no_cadastro,
           EXISTS (FROM airports WHERE icao = icao_destino AND icao <> '') AS destino_no_cadastro,
           EXISTS (FROM carriers_silver_load WHERE icao = icao_empresa AND icao <> '') AS empresa_no_cadastro
    FROM flights_silver_load
)
SELECT *,
       ['horarios_previstos_presentes', 'situacao_voo_conhecida', 'chegada_prevista_depois_da_partida_prevista',
        'chegada_real_depois_da_partida_real', 'atraso_partida_plausivel', 'atraso_chegada_plausivel',
        'empresa_no_cadastro_anac', 'aeroporto_origem_no_cadastro_anac', 'aeroporto_destino_no_cadastro_anac'] AS rules,
       [list_count([partida_prevista, chegada_prevista]) = 2,
        (situacao_voo IN ('REALIZADO', 'CANCELADO')) IS TRUE,
        (chegada_prevista <= partida_prevista) IS NOT TRUE,
        (chegada_real <= partida_real) IS NOT TRUE,
        (atraso_partida_min BETWEEN -120 AND 1440) IS NOT FALSE,
        (atraso_chegada_min BETWEEN -120 AND 1440) IS NOT FALSE,
        empresa_no_cadastro, origem_no_cadastro, destino_no_cadastro] AS passes
FROM flagged
