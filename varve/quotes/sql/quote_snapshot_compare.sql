-- uses: stamped_quote_lines
WITH ends AS (
    SELECT year, min(_ingested_at) AS first_loaded_at, max(_ingested_at) AS current_loaded_at
    FROM stamped_quote_lines
    GROUP BY year
), copies AS (
    SELECT year, first_loaded_at, current_loaded_at, content,
           count(*) FILTER (_ingested_at = first_loaded_at) AS in_first,
           count(*) FILTER (_ingested_at = current_loaded_at) AS in_current
    FROM stamped_quote_lines JOIN ends USING (year)
    GROUP BY ALL
)
SELECT year, first_loaded_at, current_loaded_at,
       sum(in_first)::BIGINT AS first_rows,
       sum(in_current)::BIGINT AS current_rows,
       sum(greatest(in_first - in_current, 0))::BIGINT AS only_in_first,
       sum(greatest(in_current - in_first, 0))::BIGINT AS only_in_current,
       bool_and(in_first = in_current) AS identical
FROM copies
GROUP BY ALL
