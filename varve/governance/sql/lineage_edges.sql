SELECT DISTINCT if(source_table_full_name <> '', source_table_full_name, '(arquivo no volume)') AS origem,
                target_table_full_name AS destino
FROM lineage_events
WHERE starts_with(destino, 'aviacao.') AND (SELECT max(event_date) FROM lineage_events) - event_date <= 7
