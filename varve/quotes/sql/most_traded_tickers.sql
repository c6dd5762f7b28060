-- uses: candles_gold_load
SELECT time, ticker,
       row_number() OVER (PARTITION BY time ORDER BY volume_total DESC, ticker)::INTEGER AS posicao,
       volume_total,
       volume_total::DOUBLE / nullif(sum(volume_total) OVER (PARTITION BY time), 0)::DOUBLE AS volume_share
FROM candles_gold_load
WHERE timeframe = '1m'
QUALIFY posicao <= 10
