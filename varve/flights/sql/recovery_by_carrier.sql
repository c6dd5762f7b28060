-- uses: flights_wide
WITH measured AS (
    SELECT nome_companhia,
           count(*) AS voos,
           round(avg(atraso_partida_min)::DECIMAL(28, 10), 2)::DOUBLE AS atraso_saida_min,
           round(avg(atraso_chegada_min)::DECIMAL(28, 10), 2)::DOUBLE AS atraso_chegada_min,
           round(avg(minutos_recuperados)::DECIMAL(28, 10), 2)::DOUBLE AS recuperados_medio_min
    FROM flights_wide
    WHERE minutos_recuperados IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking::INTEGER AS posicao
FROM measured
WHERE voos >= (SELECT least(10000, count(*) / 100) FROM flights_wide)
WINDOW ranking AS (
    ORDER BY recuperados_medio_min DESC NULLS LAST,
             nome_companhia NULLS FIRST
)
