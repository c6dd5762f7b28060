-- uses: stream_quotes_upsert
SELECT ticker, date_trunc('month', data_pregao)::DATE AS time,
       first(preco_abertura ORDER BY data_pregao) AS open, max(preco_maximo) AS high, min(preco_minimo) AS low,
       last(preco_fechamento ORDER BY data_pregao) AS close,
       sum(volume_total)::DECIMAL(28, 2) AS volume_total, count(*)::INTEGER AS trading_days
FROM stream_quotes_upsert
WHERE ticker <> '' AND tipo_mercado = '010' AND preco_minimo > 0
  AND preco_abertura BETWEEN preco_minimo AND preco_maximo AND preco_fechamento BETWEEN preco_minimo AND preco_maximo
GROUP BY ALL
