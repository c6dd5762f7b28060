-- uses: flight_csv_fields, flight_file_headers
SELECT v[1] AS icao_empresa, v[2] AS numero_voo, v[3] AS codigo_di, v[4] AS codigo_tipo_linha,
       v[5] AS icao_origem, v[6] AS icao_destino, v[7] AS partida_prevista, v[8] AS partida_real,
       v[9] AS chegada_prevista, v[10] AS chegada_real, v[11] AS situacao_voo, v[12] AS codigo_justificativa,
       file_name AS _arquivo_origem, landed_at AS _ingerido_em
FROM (
    SELECT file_name, landed_at, [fields[list_position(header, name)] FOR name IN required] AS v
    FROM flight_csv_fields JOIN flight_file_headers USING (file_name)
    WHERE line_no > 2 AND list_has_all(header, required)
)
