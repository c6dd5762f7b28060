-- uses: flight_rule_results
SELECT regra, posicao::INTEGER AS posicao,
       count(*) FILTER (passed) AS aprovadas, count(*) FILTER (NOT passed) AS reprovadas
FROM (
    SELECT unnest(rules) AS regra, generate_subscripts(rules, 1) AS posicao, unnest(passes) AS passed
    FROM flight_rule_results
)
GROUP BY ALL
