-- uses: flights_wide
WITH measured AS (
    SELECT nome_aeroporto_origem, municipio_origem,
           count(*) FILTER (escopo_voo = 'Domestico') AS voos_domesticos,
           count(*) FILTER (escopo_voo = 'Internacional') AS voos_internacionais,
           avg(atraso_partida_min) FILTER (escopo_voo = 'Domestico') AS home,
           avg(atraso_partida_min) FILTER (escopo_voo = 'Internacional') AS abroad
    FROM flights_wide
    WHERE pais_origem = 'Brasil'
    GROUP BY ALL
)
SELECT * EXCLUDE (home, abroad),
       round(home::DECIMAL(28, 10), 2)::DOUBLE AS atraso_domestico,
       round(abroad::DECIMAL(28, 10), 2)::DOUBLE AS atraso_internacional,
       round((abroad - home)::DECIMAL(28, 10), 2)::DOUBLE AS diferenca_min,
       row_number() OVER (
           ORDER BY diferenca_min DESC NULLS LAST, nome_aeroporto_origem NULLS FIRST, municipio_origem NULLS FIRST
       )::INTEGER AS posicao
FROM measured
WHERE least(voos_domesticos, voos_internacionais) >= (SELECT least(2000, count(*) / 500) FROM flights_wide)
QUALIFY posicao <= 10
