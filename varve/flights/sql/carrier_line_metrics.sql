-- uses: flights_fact
SELECT nome_companhia, descricao_tipo_linha,
       count(*) AS voos,
       round(avg(100 * (voo_cancelado IS TRUE)::INTEGER)::DECIMAL(28, 10), 2)::DOUBLE AS pct_cancelados,
       round(avg(atraso_partida_min)::DECIMAL(28, 10), 2)::DOUBLE AS atraso_medio_min,
       round(avg(100 * (atraso_partida_min > 15)::INTEGER)::DECIMAL(28, 10), 2)::DOUBLE AS pct_atrasados,
       round(avg(100 * (atraso_partida_min <= 15)::INTEGER)::DECIMAL(28, 10), 2)::DOUBLE AS pct_pontuais
FROM flights_fact
GROUP BY ALL
