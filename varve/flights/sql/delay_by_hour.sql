-- uses: flights_fact
SELECT hora_partida_prevista AS hora,
       count(*) AS voos,
       round(avg(atraso_partida_min)::DECIMAL(28, 10), 2)::DOUBLE AS atraso_medio_min,
       round(avg(100 * (atraso_partida_min > 15)::INTEGER)::DECIMAL(28, 10), 2)::DOUBLE AS pct_atrasados
FROM flights_fact
WHERE partida_prevista IS NOT NULL
GROUP BY ALL
