-- uses: quotes_silver_load
WITH daily AS (
    SELECT ticker, '1d' AS timeframe, data_pregao AS time, tipo_mercado,
           preco_abertura AS open, preco_maximo AS high, preco_minimo AS low, preco_fechamento AS close,
           volume_total::DECIMAL(28, 2) AS volume_total
    FROM quotes_silver_load
    WHERE ticker <> '' AND tipo_mercado = '010' AND low > 0
      AND open BETWEEN low AND high AND close BETWEEN low AND high
    QUALIFY year = max(year) OVER (PARTITION BY ticker, data_pregao)
)
SELECT * FROM daily
UNION ALL
SELECT ticker, '1m', date_trunc('month', time)::DATE AS month_start, '010',
       first(open ORDER BY time), max(high), min(low), last(close ORDER BY time), sum(volume_total)::DECIMAL(28, 2)
FROM daily
GROUP BY ticker, month_start
