-- uses: parsed_trades
SELECT ticker, data_pregao, tipo_mercado, year,
       count(*) AS records,
       count(DISTINCT [preco_abertura, preco_maximo, preco_minimo, preco_fechamento, volume_total]) AS variants,
       min(preco_fechamento) AS lowest_close,
       max(preco_fechamento) AS highest_close,
       last(preco_fechamento ORDER BY _source_file, content) AS kept_close
FROM parsed_trades
WHERE in_newest_load AND NOT malformed
GROUP BY ALL
HAVING variants > 1
