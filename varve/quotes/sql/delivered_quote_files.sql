-- Every file with a year that is listed (layer raw) or has lines (layer bronze).
SELECT *, try_cast(regexp_extract(source_file, 'COTAHIST_A([0-9]{4})', 1) AS INTEGER) AS year
FROM (
    SELECT 'raw' AS layer, source_file, loaded_at FROM quote_files
    UNION
    SELECT 'bronze', source_file, loaded_at FROM quote_lines
)
WHERE year IS NOT NULL
