SELECT table_catalog, table_schema, table_name,
       count(*) AS colunas,
       count(*) - count(nullif(column_comment, '')) AS sem_comentario,
       round((100 * count(nullif(column_comment, '')) / count(*))::DECIMAL(28, 10), 1)::DOUBLE AS pct_documentado
FROM catalog_columns
WHERE table_schema IN ('silver', 'gold')
GROUP BY ALL
