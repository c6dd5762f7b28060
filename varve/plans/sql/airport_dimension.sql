-- uses: preferred_airports
SELECT code AS icao_aeroporto,
       coalesce(nome, format('AEROPORTO FORA DO CADASTRO ANAC ({})', code)) AS nome_aeroporto,
       municipio AS municipio_aeroporto,
       uf AS uf_aeroporto,
       if(left(code, 2) IN ('SB', 'SD', 'SI', 'SJ', 'SN', 'SS', 'SW'), 'Brasil', 'Exterior') AS pais_aeroporto,
       icao IS NOT NULL AS no_cadastro_anac
FROM (SELECT DISTINCT unnest([icao_origem, icao_destino]) AS code FROM flight_legs)
LEFT JOIN preferred_airports ON icao = code
WHERE code <> ''
