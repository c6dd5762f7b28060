-- uses: flight_rule_results
SELECT _arquivo_origem, regra, count(*) FILTER (passed) AS aprovadas, count(*) FILTER (NOT passed) AS reprovadas
FROM (SELECT _arquivo_origem, unnest(rules) AS regra, unnest(passes) AS passed FROM flight_rule_results)
GROUP BY ALL
