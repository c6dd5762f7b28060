-- uses: flights_fact
WITH days AS (
    SELECT icao_origem, partida_prevista_data,
           avg(atraso_partida_min) FILTER (hora_partida_prevista BETWEEN 5 AND 11) AS morning,
           avg(atraso_partida_min) FILTER (hora_partida_prevista BETWEEN 18 AND 23) AS evening
    FROM flights_fact
    WHERE icao_origem <> ''
    GROUP BY ALL
)
SELECT icao_origem, count(*) AS day_count, avg(morning) AS morning_mean, avg(evening) AS evening_mean,
       if(count(DISTINCT morning) > 1, regr_slope(evening, morning), NULL) AS slope,
       if(count(DISTINCT morning) > 1 AND count(DISTINCT evening) > 1, corr(evening, morning), NULL) AS correlation
FROM days
WHERE morning IS NOT NULL AND evening IS NOT NULL
GROUP BY icao_origem
HAVING count(*) >= 10
