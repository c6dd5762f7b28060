-- uses: stamped_quote_lines
SELECT _source_file AS source_file, _ingested_at AS loaded_at, line_no,
       CASE WHEN content = '' THEN 'blank_line'
            WHEN strlen(content) <> 245 THEN 'bad_width'
            WHEN left(content, 2) NOT IN ('00', '01', '99') THEN 'bad_type' END AS fault,
       strlen(content)::INTEGER AS width
FROM stamped_quote_lines
WHERE fault IS NOT NULL
UNION ALL
SELECT source_file, loaded_at, 0, 'empty_file', 0
FROM (SELECT source_file, loaded_at FROM quote_files EXCEPT SELECT source_file, loaded_at FROM quote_lines)
