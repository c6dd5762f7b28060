SELECT DISTINCT ON (icao) icao, nome, municipio, uf
FROM airports
WHERE icao <> ''
ORDER BY icao, nome NULLS FIRST, municipio NULLS FIRST, uf NULLS FIRST
