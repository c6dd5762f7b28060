WITH typed AS (
    SELECT * EXCLUDE (partida_prevista, partida_real, chegada_prevista, chegada_real),
           [CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?')
                  AND text >= '0001' THEN try_cast(left(text, 26) AS TIMESTAMP) END
            FOR text IN [partida_prevista, partida_real, chegada_prevista, chegada_real]] AS t
    FROM flight_legs
)
SELECT icao_empresa, numero_voo, codigo_di, codigo_tipo_linha, icao_origem, icao_destino,
       t[1] AS partida_prevista, t[1]::DATE AS partida_prevista_data, strftime(t[1], '%H:%M') AS partida_prevista_hora,
       t[2] AS partida_real, t[2]::DATE AS partida_real_data, strftime(t[2], '%H:%M') AS partida_real_hora,
       t[3] AS chegada_prevista, t[3]::DATE AS chegada_prevista_data, strftime(t[3], '%H:%M') AS chegada_prevista_hora,
       t[4] AS chegada_real, t[4]::DATE AS chegada_real_data, strftime(t[4], '%H:%M') AS chegada_real_hora,
       situacao_voo,
       nullif(codigo_justificativa, 'N/A') AS codigo_justificativa,
       try_cast((epoch_us(t[2]) - epoch_us(t[1])) // 60000000 AS INTEGER) AS atraso_partida_min,
       try_cast((epoch_us(t[4]) - epoch_us(t[3])) // 60000000 AS INTEGER) AS atraso_chegada_min,
       try_cast(atraso_partida_min::BIGINT - atraso_chegada_min AS INTEGER) AS minutos_recuperados,
       _arquivo_origem, _ingerido_em
FROM typed
