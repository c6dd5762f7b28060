-- uses: flights_fact
SELECT escopo_voo,
       count(*) AS voos,
       round(avg(atraso_partida_min)::DECIMAL(28, 10), 2)::DOUBLE AS atraso_medio_min,
       round(avg(100 * (atraso_partida_min > 15)::INTEGER)::DECIMAL(28, 10), 2)::DOUBLE AS pct_atrasados,
       row_number() OVER (ORDER BY count(*) DESC, escopo_voo)::INTEGER AS posicao
FROM flights_fact
GROUP BY escopo_voo
