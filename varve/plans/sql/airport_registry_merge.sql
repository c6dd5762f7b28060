-- uses: preferred_airports, airports_bronze_load
WITH edition AS (
    SELECT DISTINCT ON (icao) icao, nome, municipio, uf
    FROM airports_bronze_load
    WHERE icao <> ''
    ORDER BY icao, nome NULLS FIRST, municipio NULLS FIRST, uf NULLS FIRST
), merged AS (
    SELECT *, 'unchanged' AS action FROM (FROM edition INTERSECT FROM preferred_airports)
    UNION ALL
    SELECT *, if(icao IN (SELECT icao FROM preferred_airports), 'updated', 'inserted')
    FROM (FROM edition EXCEPT FROM preferred_airports)
    UNION ALL
    SELECT *, 'retired' FROM preferred_airports ANTI JOIN edition USING (icao)
)
SELECT icao, action, nome, municipio, uf,
       (SELECT count(*) FROM flight_legs WHERE icao_origem = icao)
       + (SELECT count(*) FROM flight_legs WHERE icao_destino = icao AND icao_origem IS DISTINCT FROM icao_destino)
           AS flight_rows
FROM merged
