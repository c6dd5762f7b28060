-- uses: lineage_distances
SELECT start AS table_full_name, count(*) FILTER (hops = 1) AS direct_targets, count(*) - 1 AS downstream_tables,
       max(hops) AS max_hops
FROM lineage_distances
WHERE start IN (
    SELECT unnest([source_table_full_name, target_table_full_name])
    FROM lineage_events
    WHERE source_table_full_name <> '' AND target_table_full_name <> ''
)
GROUP BY start
