-- uses: flights_wide
WITH measured AS (
    SELECT rota_municipios, rota_icao,
           count(*) AS voos,
           round(avg(atraso_partida_min)::DECIMAL(28, 10), 2)::DOUBLE AS atraso_medio_min,
           round(avg(100 * (atraso_partida_min > 15)::INTEGER)::DECIMAL(28, 10), 2)::DOUBLE AS pct_atrasados
    FROM flights_wide
    WHERE escopo_voo = 'Domestico'
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking::INTEGER AS posicao
FROM measured
WHERE voos >= (SELECT least(2000, count(*) / 500) FROM flights_wide)
WINDOW ranking AS (
    ORDER BY atraso_medio_min DESC NULLS LAST,
             rota_municipios NULLS FIRST, rota_icao NULLS FIRST
)
QUALIFY posicao <= 10
