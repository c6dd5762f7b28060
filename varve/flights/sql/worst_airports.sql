-- uses: flights_wide
WITH measured AS (
    SELECT nome_aeroporto_origem, municipio_origem, uf_origem,
           count(*) AS voos,
           round(avg(atraso_partida_min)::DECIMAL(28, 10), 2)::DOUBLE AS atraso_medio_min,
           round(avg(100 * (atraso_partida_min > 15)::INTEGER)::DECIMAL(28, 10), 2)::DOUBLE AS pct_atrasados
    FROM flights_wide
    WHERE pais_origem = 'Brasil'
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking::INTEGER AS posicao
FROM measured
WHERE voos >= (SELECT least(5000, count(*) / 200) FROM flights_wide)
WINDOW ranking AS (
    ORDER BY pct_atrasados DESC NULLS LAST,
             nome_aeroporto_origem NULLS FIRST, municipio_origem NULLS FIRST, uf_origem NULLS FIRST
)
QUALIFY posicao <= 10
