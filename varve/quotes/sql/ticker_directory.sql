-- uses: candles_gold_load
SELECT ticker, count(*) AS daily_candles, min(time) AS first_day, max(time) AS last_day,
       regexp_full_match(ticker, '[A-Z0-9]{1,12}') AS published
FROM candles_gold_load
WHERE timeframe = '1d'
GROUP BY ticker
