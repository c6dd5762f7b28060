-- uses: flights_silver_load, carriers_silver_load, airports_silver_load, flights_fact, flights_wide
SELECT *, expected_rows - actual_rows AS difference
FROM (
    VALUES ('vra', (SELECT count(*) FROM flight_legs), (SELECT count(*) FROM flights_silver_load)),
           ('empresas', (SELECT count(*) FROM carriers_national) + (SELECT count(*) FROM carriers_foreign),
            (SELECT count(*) FROM carriers_silver_load)),
           ('aerodromos', (SELECT count(*) FROM airports), (SELECT count(*) FROM airports_silver_load)),
           ('codigos_operacao', (SELECT count(*) FROM operation_codes), (SELECT count(*) FROM operation_codes)),
           ('fato_voos',
            (SELECT count(DISTINCT (icao_empresa, numero_voo, codigo_di, codigo_tipo_linha, icao_origem, icao_destino,
                                    partida_prevista, partida_real, chegada_prevista, chegada_real, situacao_voo))
             FROM flights_silver_load),
            (SELECT count(*) FROM flights_fact)),
           ('obt_voos', (SELECT count(*) FROM flights_fact), (SELECT count(*) FROM flights_wide))
) AS checks (check_name, expected_rows, actual_rows)
