-- uses: candles_gold_load
SELECT ticker, time, close, volume_total,
       row_number() OVER (ORDER BY volume_total DESC, ticker, time)::INTEGER AS row_no,
       count(*) OVER () > 1000 AS truncated
FROM candles_gold_load
WHERE timeframe = '1d'
QUALIFY row_no <= 1000
