SELECT 'nacional' AS registry, count(*) AS linhas, count(nullif(icao, '')) AS com_icao,
       count(DISTINCT nullif(icao, '')) AS icao_distintos
FROM carriers_national
UNION ALL
SELECT 'estrangeira', count(*), count(nullif(icao, '')), count(DISTINCT nullif(icao, '')) FROM carriers_foreign
UNION ALL
SELECT 'aerodromos', count(*), count(nullif(icao, '')), count(DISTINCT nullif(icao, '')) FROM airports
