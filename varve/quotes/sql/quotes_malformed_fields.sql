-- uses: parsed_trades
SELECT _source_file, _ingested_at, line_no, field, text
FROM (
    SELECT *,
           unnest(['data_pregao', 'preco_abertura', 'preco_maximo', 'preco_minimo', 'preco_fechamento', 'volume_total'])
               AS field,
           unnest([content[3:10], content[57:69], content[70:82], content[83:95], content[109:121], content[171:188]])
               AS text,
           unnest([year(data_pregao), preco_abertura, preco_maximo, preco_minimo, preco_fechamento, volume_total])
               AS parsed
    FROM parsed_trades
)
WHERE parsed IS NULL
