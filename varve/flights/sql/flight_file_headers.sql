-- uses: flight_csv_fields
-- Each flight file's header beside the twelve names that it must have.
SELECT file_name, coalesce(fields, []) AS header,
       ['ICAO Empresa Aérea', 'Número Voo', 'Código Autorização (DI)', 'Código Tipo Linha', 'ICAO Aeródromo Origem',
        'ICAO Aeródromo Destino', 'Partida Prevista', 'Partida Real', 'Chegada Prevista', 'Chegada Real',
        'Situação Voo', 'Código Justificativa'] AS required
FROM (SELECT DISTINCT file_name FROM flight_csv_lines)
LEFT JOIN (FROM flight_csv_fields WHERE line_no = 2) USING (file_name)
