-- uses: candles_gold_load
SELECT ticker, timeframe, time, volume_total, if(close < open, 'down', 'up') AS direction FROM candles_gold_load
