-- uses: flight_rule_results
SELECT * EXCLUDE (rules, passes),
       array_to_string(list_where(rules, [NOT passed FOR passed IN passes]), ' | ') AS motivos_quarentena
FROM flight_rule_results
WHERE list_contains(passes, false)
