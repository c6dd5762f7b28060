-- uses: flights_fact
SELECT count(*) AS recuperou_algum_minuto,
       count(*) FILTER (atraso_chegada_min <= 0) AS chegou_adiantado_ou_no_horario,
       count(*) FILTER (atraso_chegada_min > 0) AS chegou_atrasado_mesmo_assim,
       count(*) FILTER (NOT chegada_pontual) AS chegou_atrasado_mais_de_15
FROM flights_fact
WHERE atraso_chegada_min < atraso_partida_min
