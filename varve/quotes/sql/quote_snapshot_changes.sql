-- uses: quote_load_history, quotes_per_load
WITH reloads AS (
    SELECT year, loaded_at, lag(loaded_at) OVER (PARTITION BY year ORDER BY version) AS previous
    FROM quote_load_history
    QUALIFY previous IS NOT NULL
), sides AS (
    SELECT year, loaded_at, ticker, data_pregao, tipo_mercado, preco_fechamento,
           [preco_abertura, preco_maximo, preco_minimo, preco_fechamento, volume_total] AS amounts,
           _bronze_ingested_at = loaded_at AS is_new
    FROM reloads JOIN quotes_per_load USING (year)
    WHERE _bronze_ingested_at IN (loaded_at, previous)
)
SELECT year, loaded_at, ticker, data_pregao, tipo_mercado,
       CASE WHEN earlier.amounts IS NULL THEN 'added'
            WHEN later.amounts IS NULL THEN 'removed'
            ELSE 'corrected' END AS change,
       earlier.preco_fechamento AS old_close,
       later.preco_fechamento AS new_close
FROM (FROM sides WHERE NOT is_new) AS earlier
FULL JOIN (FROM sides WHERE is_new) AS later USING (year, loaded_at, ticker, data_pregao, tipo_mercado)
WHERE earlier.amounts IS DISTINCT FROM later.amounts
