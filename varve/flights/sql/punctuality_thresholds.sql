-- uses: flights_fact
SELECT nome_companhia, limit_min,
       count(atraso_partida_min) AS rated_departures,
       round(avg(100 * (atraso_partida_min <= limit_min)::INTEGER)::DECIMAL(28, 10), 2)::DOUBLE
           AS pct_departures_on_time,
       count(atraso_chegada_min) AS rated_arrivals,
       round(avg(100 * (atraso_chegada_min <= limit_min)::INTEGER)::DECIMAL(28, 10), 2)::DOUBLE
           AS pct_arrivals_on_time
FROM (SELECT *, unnest([15, 30]) AS limit_min FROM flights_fact)
GROUP BY ALL
