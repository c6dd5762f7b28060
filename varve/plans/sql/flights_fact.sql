-- uses: flights_silver_load, preferred_carriers
WITH legs AS (
    SELECT DISTINCT * EXCLUDE (codigo_justificativa, _arquivo_origem, _ingerido_em),
           coalesce(least(atraso_partida_min, atraso_chegada_min) >= -120
                    AND greatest(atraso_partida_min, atraso_chegada_min) <= 1440, true) AS plausible
    FROM flights_silver_load
)
SELECT icao_empresa,
       coalesce(razao_social, 'COMPANHIA NAO CADASTRADA (' || icao_empresa || ')') AS nome_companhia,
       origem_cadastro AS cadastro_companhia,
       numero_voo,
       codigo_di,
       coalesce((SELECT descricao FROM operation_codes WHERE dominio = 'codigo_di' AND codigo = codigo_di),
                'Codigo nao catalogado (' || codigo_di || ')') AS descricao_di,
       codigo_tipo_linha,
       coalesce((SELECT descricao FROM operation_codes
                 WHERE dominio = 'codigo_tipo_linha' AND codigo = codigo_tipo_linha),
                'Codigo nao catalogado (' || codigo_tipo_linha || ')') AS descricao_tipo_linha,
       coalesce(MAP {'N': 'Domestico', 'C': 'Domestico', 'I': 'Internacional', 'G': 'Internacional'}[codigo_tipo_linha],
                'Nao classificado') AS escopo_voo,
       icao_origem, icao_destino, icao_origem || ' - ' || icao_destino AS rota,
       partida_prevista, partida_prevista_data, partida_prevista_hora,
       hour(partida_prevista)::INTEGER AS hora_partida_prevista,
       ['domingo', 'segunda', 'terca', 'quarta', 'quinta', 'sexta', 'sabado'][dayofweek(partida_prevista) + 1]
           AS dia_semana,
       date_trunc('month', partida_prevista)::DATE AS mes_referencia,
       partida_real, chegada_prevista, chegada_real,
       if(plausible, legs.atraso_partida_min, NULL) AS atraso_partida_min,
       if(plausible, legs.atraso_chegada_min, NULL) AS atraso_chegada_min,
       if(plausible, legs.minutos_recuperados, NULL) AS minutos_recuperados,
       NOT plausible AS atraso_fora_de_faixa,
       if(plausible, legs.atraso_partida_min <= 15, NULL) AS partida_pontual,
       if(plausible, legs.atraso_chegada_min <= 15, NULL) AS chegada_pontual,
       situacao_voo, situacao_voo = 'CANCELADO' AS voo_cancelado, situacao_voo = 'REALIZADO' AS voo_realizado
FROM legs LEFT JOIN preferred_carriers ON icao = icao_empresa
