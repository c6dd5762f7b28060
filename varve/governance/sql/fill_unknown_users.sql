SELECT * REPLACE ('USER_DESCONHECIDO' AS id_usuario), events.id_usuario IS NULL AS was_null
FROM lineage_events AS events
WHERE events.id_usuario IS NULL OR events.id_usuario = 'USER_DESCONHECIDO'
