-- uses: stamped_quote_lines, parsed_trades
WITH trades AS (
    SELECT *,
           [preco_abertura, preco_maximo, preco_minimo, preco_fechamento] AS prices,
           tipo_mercado = '020' AND list_count(prices) = 4 AND list_min(prices) = 0 AND list_max(prices) = 0 AS unpriced
    FROM parsed_trades
    WHERE in_newest_load
)
SELECT year,
       count(content) AS total,
       count(content) FILTER (data_pregao IS NULL OR ticker = '') AS invalid_keys,
       count(content) FILTER (NOT unpriced AND (list_count(prices) < 4 OR list_min(prices) <= 0)) AS invalid_prices,
       count(content) FILTER (unpriced) AS unpriced_fractional_records,
       count(content) FILTER (preco_maximo < preco_minimo) AS invalid_price_ranges,
       total > 0 AND invalid_keys + invalid_prices + invalid_price_ranges = 0 AS passed
FROM (SELECT DISTINCT year FROM stamped_quote_lines WHERE year IS NOT NULL) LEFT JOIN trades USING (year)
GROUP BY year
