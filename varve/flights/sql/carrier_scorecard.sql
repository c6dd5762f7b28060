-- uses: flights_wide
WITH measured AS (
    SELECT nome_companhia,
           count(*) AS voos,
           round(avg(100 * (voo_cancelado IS TRUE)::INTEGER)::DECIMAL(28, 10), 2)::DOUBLE AS pct_cancelados,
           round(avg(100 * (atraso_partida_min <= 15)::INTEGER)::DECIMAL(28, 10), 2)::DOUBLE AS pct_pontuais,
           round(avg(atraso_partida_min)::DECIMAL(28, 10), 2)::DOUBLE AS atraso_medio_min
    FROM flights_wide
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking::INTEGER AS posicao
FROM measured
WHERE voos >= (SELECT least(10000, count(*) / 100) FROM flights_wide)
WINDOW ranking AS (
    ORDER BY pct_pontuais DESC NULLS LAST,
             nome_companhia NULLS FIRST
)
