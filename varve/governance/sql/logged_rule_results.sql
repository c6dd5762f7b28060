SELECT update_id, event_time, entry ->> 'name' AS regra, entry ->> 'dataset' AS dataset,
       (entry ->> 'passed_records')::BIGINT AS aprovadas, (entry ->> 'failed_records')::BIGINT AS reprovadas
FROM (
    SELECT origin.update_id AS update_id, event_time,
           unnest(json_extract(if(json_valid(details), details, NULL), '$.flow_progress.data_quality.expectations[*]'))
               AS entry
    FROM quality_events
    WHERE event_type = 'flow_progress'
)
WHERE json_type(entry) = 'OBJECT'
