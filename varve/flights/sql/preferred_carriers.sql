-- uses: carriers_silver_load
SELECT DISTINCT ON (icao)
       icao, razao_social, origem_cadastro, situacao IS NOT DISTINCT FROM 'ATIVA' AS ativa,
       count(*) OVER (PARTITION BY icao) AS entries
FROM carriers_silver_load
WHERE icao <> ''
ORDER BY icao, ativa DESC, razao_social NULLS FIRST, origem_cadastro
