-- uses: flights_quarantine
SELECT motivos_quarentena, count(*) AS row_count, count(DISTINCT _arquivo_origem) AS file_count,
       min(partida_prevista_data) AS first_day, max(partida_prevista_data) AS last_day
FROM flights_quarantine
GROUP BY ALL
