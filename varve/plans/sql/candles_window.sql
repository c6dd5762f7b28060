-- uses: candles_as_doubles
WITH requests (request_no, ticker, timeframe, first_day, last_day, row_limit) AS (
    VALUES (1, 'ZEFA3', '1d', DATE '2025-01-01', DATE '2025-12-31', 5000),
           (2, 'ZEFA3', '1m', DATE '2021-03-01', DATE '2024-06-01', 5000),
           (3, 'ZEFA4', '1d', NULL, NULL, 100),
           (4, 'NADA3', '1d', NULL, NULL, 5000)
)
SELECT request_no, time, row_number() OVER (PARTITION BY request_no ORDER BY time)::INTEGER AS row_no,
       ticker, timeframe, open, high, low, close, volume_total
FROM requests JOIN candles_as_doubles USING (ticker, timeframe)
WHERE first_day IS NULL OR time BETWEEN first_day AND last_day
QUALIFY row_no <= row_limit
