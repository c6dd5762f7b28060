-- uses: logged_rule_results
SELECT * REPLACE (try_cast(aprovadas AS BIGINT) AS aprovadas, try_cast(reprovadas AS BIGINT) AS reprovadas),
       round((reprovadas * 100 / nullif(aprovadas + reprovadas, 0))::DECIMAL(28, 10), 2)::DOUBLE AS pct_reprovado
FROM (
    SELECT date_trunc('month', event_time)::DATE AS month_start, dataset, regra, count(DISTINCT update_id) AS updates,
           sum(ifnull(aprovadas, 0)) AS aprovadas, sum(ifnull(reprovadas, 0)) AS reprovadas
    FROM logged_rule_results
    GROUP BY ALL
)
