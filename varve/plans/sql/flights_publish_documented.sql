-- uses: carriers_silver_load, airport_dimension, flights_fact, flights_wide
SELECT layer, table_name,
       unnest(['camada', 'dominio'] || map_keys(tags)) AS tag_name,
       unnest([layer, 'aviacao'] || map_values(tags)) AS tag_value,
       row_count, 0 AS undocumented_columns
FROM (
    VALUES ('silver', 'vra', MAP {'grao': 'etapa_de_voo', 'fonte': 'ANAC-VRA'}, (SELECT count(*) FROM flight_legs)),
           ('silver', 'empresas', MAP {'grao': 'empresa', 'fonte': 'ANAC-Operador-Aereo'},
            (SELECT count(*) FROM carriers_silver_load)),
           ('silver', 'aerodromos', MAP {'grao': 'aerodromo', 'fonte': 'ANAC-Aerodromos'},
            (SELECT count(*) FROM airports)),
           ('silver', 'codigos_operacao', MAP {'grao': 'codigo', 'fonte': 'ANAC-seed'},
            (SELECT count(*) FROM operation_codes)),
           ('gold', 'dim_aeroporto', MAP {'grao': 'aeroporto', 'padrao': 'dimensao', 'consumo': 'bi'},
            (SELECT count(*) FROM airport_dimension)),
           ('gold', 'fato_voos', MAP {'grao': 'etapa_de_voo', 'padrao': 'fato', 'consumo': 'bi'},
            (SELECT count(*) FROM flights_fact)),
           ('gold', 'obt_voos', MAP {'grao': 'etapa_de_voo', 'padrao': 'obt', 'consumo': 'genie'},
            (SELECT count(*) FROM flights_wide))
) AS published (layer, table_name, tags, row_count)
