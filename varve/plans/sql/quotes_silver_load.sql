-- uses: quotes_per_load
SELECT * EXCLUDE (delivery) FROM quotes_per_load WHERE delivery.newest AND NOT delivery.refused
