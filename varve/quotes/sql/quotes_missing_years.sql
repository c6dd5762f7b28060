-- uses: delivered_quote_files
SELECT unnest(['raw', 'bronze']) AS layer, year::INTEGER AS year
FROM (SELECT unnest(generate_series(min(year), max(year))) AS year FROM delivered_quote_files)
EXCEPT
SELECT layer, year FROM delivered_quote_files
