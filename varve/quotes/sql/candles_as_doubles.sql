-- uses: candles_gold_load
-- Going through text gives the nearest double even for 18 digits.
SELECT ticker, timeframe, time, COLUMNS(['open', 'high', 'low', 'close', 'volume_total'])::VARCHAR::DOUBLE
FROM candles_gold_load
