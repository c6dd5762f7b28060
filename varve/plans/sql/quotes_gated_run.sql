-- uses: delivered_quote_files, stamped_quote_lines, quotes_raw_gate, quotes_bronze_gate, quotes_silver_load
WITH inputs AS (
    SELECT DISTINCT year, source_file, loaded_at
    FROM delivered_quote_files
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY year)
), verdicts AS (
    SELECT year::INTEGER AS year,
           CASE WHEN year NOT IN (SELECT year FROM inputs) THEN 'missing'
                WHEN year IN (SELECT year FROM inputs JOIN quotes_raw_gate USING (source_file, loaded_at))
                    THEN 'raw_failed'
                WHEN year IN (SELECT year FROM quotes_bronze_gate WHERE NOT passed) THEN 'bronze_failed'
                WHEN year NOT IN (SELECT year FROM quotes_silver_load) THEN 'silver_failed'
                ELSE 'loaded' END AS verdict
    FROM (SELECT unnest(generate_series(min(year), max(year))) AS year FROM inputs)
), lines AS (
    SELECT inputs.year, count(*) AS line_count
    FROM inputs JOIN stamped_quote_lines ON source_file = _source_file AND loaded_at = _ingested_at
    GROUP BY inputs.year
), quotes AS (
    SELECT year, count(*) AS quote_count FROM quotes_silver_load GROUP BY year
)
SELECT year, verdict,
       if(verdict IN ('missing', 'raw_failed'), 0, line_count) AS bronze_rows,
       if(verdict = 'loaded', quote_count, 0) AS silver_rows,
       bool_and(verdict = 'loaded') OVER () AS gold_built
FROM verdicts LEFT JOIN lines USING (year) LEFT JOIN quotes USING (year)
