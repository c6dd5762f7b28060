-- uses: lineage_distances
SELECT node AS gold_table, start AS root_table, hops
FROM lineage_distances
WHERE string_split(node, '.')[2] = 'gold'
  AND start IN (SELECT target_table_full_name FROM lineage_events WHERE ifnull(source_table_full_name, '') = '')
