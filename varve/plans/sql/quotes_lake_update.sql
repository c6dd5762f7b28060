-- uses: delivered_quote_files, stamped_quote_lines, quotes_raw_gate, parsed_trades, quotes_per_load
WITH trades AS (
    SELECT *,
           [preco_abertura, preco_maximo, preco_minimo, preco_fechamento] AS prices,
           tipo_mercado = '020' AND list_count(prices) = 4 AND list_min(prices) = 0 AND list_max(prices) = 0 AS unpriced
    FROM parsed_trades
), checked AS (
    SELECT _ingested_at AS loaded_at, year, bool_or(malformed) AS refused,
           count(*) FILTER (data_pregao IS NULL OR ticker = '' OR preco_maximo < preco_minimo
                            OR NOT unpriced AND (list_count(prices) < 4 OR list_min(prices) <= 0)) AS invalid
    FROM trades
    GROUP BY ALL
), requests AS (
    SELECT loaded_at, year, count(fault) AS raw_faults
    FROM delivered_quote_files LEFT JOIN quotes_raw_gate USING (source_file, loaded_at)
    GROUP BY ALL
), verdicts AS (
    SELECT loaded_at, year,
           CASE WHEN raw_faults > 0 THEN 'raw_failed'
                WHEN invalid IS DISTINCT FROM 0 THEN 'bronze_failed'
                WHEN refused THEN 'silver_failed'
                ELSE 'loaded' END AS verdict
    FROM requests LEFT JOIN checked USING (loaded_at, year)
), runs AS (
    SELECT loaded_at, bool_and(verdict = 'loaded') AS gold_built FROM verdicts GROUP BY ALL
), bronze AS (
    SELECT loaded_at, year, count(*) AS line_count
    FROM runs JOIN stamped_quote_lines ON _ingested_at <= loaded_at
    WHERE (_ingested_at, year) IN (SELECT loaded_at, year FROM verdicts WHERE verdict <> 'raw_failed')
    GROUP BY ALL
), stored_quotes AS (
    SELECT *
    FROM (
        SELECT runs.loaded_at, gold_built, year, max(verdicts.loaded_at) AS _bronze_ingested_at
        FROM runs JOIN verdicts ON verdicts.loaded_at <= runs.loaded_at AND verdict = 'loaded'
        GROUP BY ALL
    ) JOIN quotes_per_load USING (year, _bronze_ingested_at)
), silver AS (
    SELECT loaded_at, year, count(*) AS quote_count, max(_bronze_ingested_at) AS silver_loaded_at
    FROM stored_quotes
    GROUP BY ALL
), built AS (
    SELECT loaded_at AS built_at, ticker,
           count(*) + count(DISTINCT date_trunc('month', data_pregao)) AS candles, sum(volume_total) AS volume
    FROM (
        SELECT * FROM stored_quotes
        WHERE gold_built AND ticker <> '' AND tipo_mercado = '010' AND preco_minimo > 0
          AND preco_abertura BETWEEN preco_minimo AND preco_maximo
          AND preco_fechamento BETWEEN preco_minimo AND preco_maximo
        QUALIFY year = max(year) OVER (PARTITION BY loaded_at, ticker, data_pregao)
    )
    GROUP BY ALL
), gold AS (
    SELECT loaded_at, sum(candles) AS candles, sum(volume) AS volume
    FROM (
        SELECT * FROM runs JOIN built ON built_at <= loaded_at
        QUALIFY built_at = max(built_at) OVER (PARTITION BY loaded_at, ticker)
    )
    GROUP BY loaded_at
)
SELECT loaded_at, year, verdict, gold_built,
       coalesce(line_count, 0) AS bronze_rows, coalesce(quote_count, 0) AS silver_rows, silver_loaded_at,
       coalesce(candles, 0)::BIGINT AS gold_candles, coalesce(volume, 0)::DECIMAL(28, 2) AS gold_volume
FROM verdicts
JOIN runs USING (loaded_at)
LEFT JOIN bronze USING (loaded_at, year)
LEFT JOIN silver USING (loaded_at, year)
LEFT JOIN gold USING (loaded_at)
