-- Each non-empty line of the flight files as a list of unquoted fields; an empty field is null.
SELECT file_name, line_no, landed_at,
       [nullif(if(regexp_full_match(field, '(?s)".*"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields
FROM (SELECT *, regexp_replace(content, '\r\z', '') AS line FROM flight_csv_lines)
WHERE line <> ''
