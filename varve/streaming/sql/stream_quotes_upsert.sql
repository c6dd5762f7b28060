-- uses: quotes_per_load
SELECT * EXCLUDE (delivery)
FROM quotes_per_load
QUALIFY row_number() OVER (
    PARTITION BY ticker, data_pregao, tipo_mercado ORDER BY _bronze_ingested_at DESC, year DESC
) = 1
