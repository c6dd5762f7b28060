-- In Latin-1 every byte is the code point of its character.
WITH decoded AS (
    SELECT landed_at,
           array_to_string([chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(file_bytes), '..')], '')
               AS text
    FROM registry_files
    WHERE file_name = 'aerodromos.csv'
), lines AS (
    SELECT landed_at, regexp_replace(unnest(parts), '\r\z', '') AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT landed_at, string_split(text, chr(10)) AS parts FROM decoded)
), split AS (
    SELECT *, [nullif(field, '') FOR field IN string_split(line, ';')] AS fields FROM lines WHERE line <> ''
), header AS (
    SELECT [list_position(fields, name)
            FOR name IN ['Código OACI', 'CIAD', 'Nome', 'Município', 'UF', 'Município Servido', 'UF Servido',
                         'Latitude', 'Longitude', 'Altitude', 'Situação']] AS p
    FROM split
    WHERE line_no = 2
)
SELECT fields[p[1]] AS icao, fields[p[2]] AS ciad, fields[p[3]] AS nome, fields[p[4]] AS municipio, fields[p[5]] AS uf,
       fields[p[6]] AS municipio_servido, fields[p[7]] AS uf_servido, fields[p[8]] AS latitude,
       fields[p[9]] AS longitude, fields[p[10]] AS altitude, fields[p[11]] AS situacao, landed_at AS _ingerido_em
FROM (SELECT *, (SELECT p FROM header) AS p FROM split)
WHERE line_no > 2 AND list_count(p) = 11
