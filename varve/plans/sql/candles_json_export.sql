-- uses: candles_gold_load
SELECT ticker, timeframe, time,
       json_object('ticker', ticker, 'timeframe', timeframe, 'time', time::VARCHAR, 'open', open::VARCHAR,
                   'high', high::VARCHAR, 'low', low::VARCHAR, 'close', close::VARCHAR,
                   'volume_total', volume_total::VARCHAR)::VARCHAR AS json_line
FROM candles_gold_load
