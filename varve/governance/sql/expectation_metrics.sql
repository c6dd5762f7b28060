-- uses: logged_rule_results
SELECT regra, dataset, aprovadas, reprovadas,
       round((reprovadas::HUGEINT * 100 / nullif(aprovadas::HUGEINT + reprovadas, 0))::DECIMAL(28, 10), 2)::DOUBLE
           AS pct_reprovado
FROM logged_rule_results
WHERE update_id = (SELECT last(origin.update_id ORDER BY event_time, event_id) FROM quality_events)
