-- uses: stamped_quote_lines
SELECT year,
       (row_number() OVER (PARTITION BY year ORDER BY _ingested_at) - 1)::INTEGER AS version,
       _ingested_at AS loaded_at,
       count(DISTINCT _source_file) AS file_count,
       count(*) AS rows_written,
       _ingested_at = max(_ingested_at) OVER (PARTITION BY year) AS is_current
FROM stamped_quote_lines
WHERE year IS NOT NULL
GROUP BY year, _ingested_at
