-- uses: flight_csv_fields, flight_file_headers
SELECT file_name,
       list_has_all(header, required) AS accepted,
       coalesce(array_to_string([name FOR name IN required IF NOT list_contains(header, name)], ' | '), '')
           AS missing_columns,
       (SELECT count(*) FROM flight_csv_fields AS line WHERE line.file_name = file.file_name AND line_no > 2) AS records
FROM flight_file_headers AS file
