-- Without the run id, which differs from run to run.
SELECT source_file AS _source_file,
       loaded_at AS _ingested_at,
       line_no,
       regexp_replace(content, '\r\z', '') AS content,
       try_cast(regexp_extract(source_file, 'COTAHIST_A([0-9]{4})', 1) AS INTEGER) AS year,
       strftime(loaded_at, '%Y-%m-%d_%H-%M-%S') AS _ingested_date
FROM quote_lines
