-- uses: stamped_quote_lines, quotes_silver_load, candles_gold_load
SELECT 'bronze' AS layer, year, count(*) AS row_count, NULL::BIGINT AS tickers, NULL::DECIMAL(28, 2) AS volume_total
FROM stamped_quote_lines
GROUP BY year
UNION ALL
SELECT 'silver', year, count(*), count(DISTINCT ticker), sum(volume_total)::DECIMAL(28, 2)
FROM quotes_silver_load
GROUP BY year
UNION ALL
SELECT 'gold_' || timeframe, year(time)::INTEGER, count(*), count(DISTINCT ticker), sum(volume_total)::DECIMAL(28, 2)
FROM candles_gold_load
GROUP BY timeframe, year(time)
