-- uses: carriers_silver_load
WITH known (column_name, code) AS (
    SELECT 'icao_empresa', icao FROM carriers_silver_load
    UNION ALL
    SELECT unnest(['icao_origem', 'icao_destino']), icao FROM airports
    UNION ALL
    SELECT dominio, codigo FROM operation_codes WHERE dominio IN ('codigo_di', 'codigo_tipo_linha')
), used AS (
    FROM flight_legs UNPIVOT INCLUDE NULLS (
        code FOR column_name IN (icao_empresa, icao_origem, icao_destino, codigo_di, codigo_tipo_linha)
    )
)
SELECT column_name, code, count(*) AS row_count, count(DISTINCT _arquivo_origem) AS file_count,
       min(_ingerido_em) AS first_loaded
FROM used ANTI JOIN (FROM known WHERE code <> '') USING (column_name, code)
GROUP BY ALL
