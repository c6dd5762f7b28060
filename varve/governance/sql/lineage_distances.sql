-- The fewest edges from every named table to each table that it reaches, itself included.
WITH RECURSIVE edges AS (
    SELECT DISTINCT source_table_full_name AS source, target_table_full_name AS target FROM lineage_events
), reached (start, node, hops) USING KEY (start, node) AS (
    SELECT DISTINCT name, name, 0 FROM (SELECT unnest([source, target]) AS name FROM edges) WHERE name <> ''
    UNION ALL
    SELECT DISTINCT start, target, hops + 1
    FROM reached JOIN edges ON source = node
    WHERE target <> ''
      AND NOT EXISTS (FROM recurring.reached AS known WHERE known.start = reached.start AND known.node = target)
)
SELECT * FROM reached
