-- uses: flights_silver_load
WITH copies AS (
    SELECT 'whole_row' AS basis, count(*) AS copies FROM flight_legs AS leg GROUP BY leg
    UNION ALL
    SELECT 'source_fields', count(*)
    FROM (SELECT * EXCLUDE (_arquivo_origem, _ingerido_em) FROM flight_legs) AS leg
    GROUP BY leg
    UNION ALL
    SELECT 'typed_leg', count(*)
    FROM flights_silver_load
    GROUP BY icao_empresa, numero_voo, codigo_di, codigo_tipo_linha, icao_origem, icao_destino,
             partida_prevista, partida_real, chegada_prevista, chegada_real, situacao_voo
)
SELECT basis, ifnull(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_rows,
       row_count - distinct_rows AS duplicates, count(*) FILTER (copies > 1) AS repeated_groups
FROM (SELECT unnest(['whole_row', 'source_fields', 'typed_leg']) AS basis) LEFT JOIN copies USING (basis)
GROUP BY basis
