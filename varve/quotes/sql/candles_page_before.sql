-- uses: candles_as_doubles
SELECT ticker, time, row_number() OVER (PARTITION BY ticker ORDER BY time)::INTEGER AS row_no,
       open, high, low, close, volume_total
FROM (
    FROM candles_as_doubles
    WHERE timeframe = '1d' AND time < DATE '2025-01-03'
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY time DESC) <= 60
)
