-- uses: parsed_trades
-- The winning well-formed trade of each quote in each load, and whether Silver refuses that load's year.
SELECT year, ticker, data_pregao, tipo_mercado,
       preco_abertura, preco_maximo, preco_minimo, preco_fechamento, volume_total,
       ticker || '|' || data_pregao::VARCHAR || '|' || tipo_mercado AS entity_id,
       _ingested_at AS _bronze_ingested_at,
       _source_file AS _raw_source_file,
       {'newest': in_newest_load, 'earliest': in_first_load, 'refused': refused} AS delivery
FROM (SELECT *, bool_or(malformed) OVER (PARTITION BY year, _ingested_at) AS refused FROM parsed_trades)
WHERE NOT malformed
QUALIFY row_number() OVER (
    PARTITION BY year, _ingested_at, ticker, data_pregao, tipo_mercado ORDER BY _source_file DESC, content DESC
) = 1
