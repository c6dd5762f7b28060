-- uses: stamped_quote_lines
-- The trades of all loads with a year. A malformed date or amount is null.
WITH sliced AS (
    SELECT *,
           substr(content, 3, 8) AS day_text,
           [CASE WHEN regexp_full_match(amount, ' *[+-]?[0-9]+ *')
                 THEN (trim(amount)::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2) END
            FOR amount IN [substr(content, 57, 13), substr(content, 70, 13), substr(content, 83, 13),
                           substr(content, 109, 13), substr(content, 171, 18)]] AS amounts,
           _ingested_at = max(_ingested_at) OVER (PARTITION BY year) AS in_newest_load,
           _ingested_at = min(_ingested_at) OVER (PARTITION BY year) AS in_first_load
    FROM stamped_quote_lines
)
SELECT year, _ingested_at, _source_file, line_no, content, in_newest_load, in_first_load,
       trim(substr(content, 13, 12), ' ') AS ticker,
       CASE WHEN regexp_full_match(day_text, '[0-9]{8}') AND day_text >= '0001'
            THEN try_strptime(day_text, '%Y%m%d')::DATE END AS data_pregao,
       substr(content, 25, 3) AS tipo_mercado,
       amounts[1] AS preco_abertura,
       amounts[2] AS preco_maximo,
       amounts[3] AS preco_minimo,
       amounts[4] AS preco_fechamento,
       amounts[5] AS volume_total,
       data_pregao IS NULL OR list_count(amounts) < 5 AS malformed
FROM sliced
WHERE year IS NOT NULL AND starts_with(content, '01')
