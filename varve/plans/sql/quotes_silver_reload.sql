-- uses: quotes_per_load
SELECT * EXCLUDE (delivery)
FROM quotes_per_load
WHERE NOT delivery.refused
QUALIFY _bronze_ingested_at = max(_bronze_ingested_at) OVER (PARTITION BY year)
