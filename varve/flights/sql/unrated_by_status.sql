-- uses: flights_fact
SELECT situacao_voo, count(*) AS voos, count(*) - count(partida_pontual) AS partida_pontual_null
FROM flights_fact
GROUP BY ALL
