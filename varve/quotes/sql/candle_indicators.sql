-- uses: candles_gold_load
WITH returns AS (
    SELECT ticker, time, close,
           close::DOUBLE / lag(close::DOUBLE) OVER (PARTITION BY ticker ORDER BY time) - 1 AS daily_return
    FROM candles_gold_load
    WHERE timeframe = '1d'
)
SELECT *,
       if(count(*) OVER last_20 = 20, avg(close) OVER last_20, NULL) AS mean_20,
       if(count(*) OVER last_200 = 200, avg(close) OVER last_200, NULL) AS mean_200,
       if(count(daily_return) OVER last_20 = 20, stddev_samp(daily_return) OVER last_20, NULL) AS volatility_20,
       1 - close::DOUBLE / max(close::DOUBLE) OVER (PARTITION BY ticker ORDER BY time) AS drawdown
FROM returns
WINDOW last_20 AS (PARTITION BY ticker ORDER BY time ROWS 19 PRECEDING),
       last_200 AS (PARTITION BY ticker ORDER BY time ROWS 199 PRECEDING)
