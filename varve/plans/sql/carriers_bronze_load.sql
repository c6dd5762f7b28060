WITH lines AS (
    SELECT file_name, landed_at, regexp_replace(unnest(parts), '\r\z', '') AS line,
           generate_subscripts(parts, 1) AS line_no
    FROM (
        SELECT *, string_split(decode(file_bytes), chr(10)) AS parts
        FROM registry_files
        WHERE file_name IN ('empresas_nacionais.csv', 'empresas_estrangeiras.csv')
    )
), split AS (
    SELECT *, [nullif(if(regexp_full_match(field, '(?s)".*"'), replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields
    FROM lines
    WHERE line <> ''
), headers AS (
    SELECT file_name, [list_position(fields, name)
                       FOR name IN ['ICAO', 'Estrangeira', 'Razao', 'Servico', 'Cidade', 'UF', 'Ativa']] AS p
    FROM split
    WHERE line_no = 2
)
SELECT fields[p[1]] AS icao, fields[p[2]] AS sigla_iata, fields[p[3]] AS razao_social, fields[p[4]] AS servico,
       fields[p[5]] AS cidade, fields[p[6]] AS uf, fields[p[7]] AS situacao,
       file_name AS _arquivo_origem, landed_at AS _ingerido_em
FROM split JOIN headers USING (file_name)
WHERE line_no > 2 AND list_count(p) = 7
