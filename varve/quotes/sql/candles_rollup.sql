-- uses: candles_gold_load
WITH periods AS (
    SELECT * EXCLUDE (timeframe, time), time AS day,
           unnest(['1w', '1q', '1y']) AS timeframe,
           unnest([date_trunc('week', time), date_trunc('quarter', time), date_trunc('year', time)])::DATE AS first_day
    FROM candles_gold_load AS candles
    WHERE candles.timeframe = '1d'
)
SELECT ticker, timeframe, first_day AS time,
       first(open ORDER BY day) AS open, max(high) AS high, min(low) AS low, last(close ORDER BY day) AS close,
       sum(volume_total)::DECIMAL(28, 2) AS volume_total, count(*)::INTEGER AS trading_days
FROM periods
GROUP BY ALL
