-- uses: flights_wide, evening_delay_inheritance
WITH asked_legs AS (
    SELECT 1 AS question_no, nome_companhia AS label, atraso_partida_min, 10000 AS flights, 100 AS one_in
    FROM flights_wide
    WHERE date_trunc('month', partida_prevista) = DATE '2026-01-01'
    UNION ALL
    SELECT 2, nome_aeroporto_origem, atraso_partida_min, 5000, 200 FROM flights_wide WHERE pais_origem = 'Exterior'
), busy_groups AS (
    SELECT question_no, label,
           round(avg(100 * (atraso_partida_min > 15)::INTEGER)::DECIMAL(28, 10), 2)::DOUBLE AS value
    FROM asked_legs
    GROUP BY question_no, label, flights, one_in
    QUALIFY count(*) >= least(flights, sum(count(*)) OVER (PARTITION BY question_no) / one_in)
)
SELECT question_no,
       row_number() OVER (PARTITION BY question_no ORDER BY value DESC NULLS LAST, label NULLS FIRST)::INTEGER
           AS posicao,
       true AS understood, label, value
FROM busy_groups
QUALIFY posicao <= 10
UNION ALL
SELECT 3, 1, true, NULL, count(*)
FROM flights_wide
WHERE icao_empresa = 'QJX' AND voo_cancelado AND partida_prevista::DATE BETWEEN '2026-03-01' AND '2026-05-31'
UNION ALL
SELECT 4, 1, true, NULL, round(avg(atraso_chegada_min)::DECIMAL(28, 10), 2)::DOUBLE
FROM flights_wide
WHERE icao_origem = 'SBQ0' AND pais_destino = 'Exterior'
UNION ALL
SELECT 5, 1, true, NULL, max(slope) FROM evening_delay_inheritance WHERE icao_origem = 'SBQ0'
UNION ALL
SELECT 6, 1, false, NULL, NULL
