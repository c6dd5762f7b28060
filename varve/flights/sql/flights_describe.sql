-- uses: flights_silver_load
SELECT column_name, count(minutes) AS value_count, avg(minutes) AS mean, stddev_samp(minutes) AS std_dev,
       min(minutes)::DOUBLE AS minimum, quantile_cont(minutes::DOUBLE, 0.25) AS p25,
       quantile_cont(minutes::DOUBLE, 0.5) AS p50, quantile_cont(minutes::DOUBLE, 0.75) AS p75,
       max(minutes)::DOUBLE AS maximum
FROM (SELECT unnest(['atraso_partida_min', 'atraso_chegada_min', 'minutos_recuperados']) AS column_name)
LEFT JOIN (
    FROM flights_silver_load
    UNPIVOT (minutes FOR column_name IN (atraso_partida_min, atraso_chegada_min, minutos_recuperados))
) USING (column_name)
GROUP BY column_name
