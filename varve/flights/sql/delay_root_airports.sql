-- uses: legs_with_inbound
WITH RECURSIVE late AS MATERIALIZED (
    SELECT *, if(inbound_departure_delay > 15 AND inbound_arrival_delay > 15, inbound_id, NULL) AS parent
    FROM legs_with_inbound
    WHERE delay > 15
), chains AS (
    SELECT id, icao_origem, 0 AS steps, 0 AS inherited FROM late WHERE parent IS NULL
    UNION ALL
    SELECT late.id, chains.icao_origem, steps + 1, delay FROM chains JOIN late ON late.parent = chains.id
)
SELECT icao_origem, count(*) FILTER (steps = 0) AS root_legs, count(*) FILTER (steps > 0) AS inherited_legs,
       sum(inherited)::BIGINT AS inherited_minutes, max(steps) AS longest_chain
FROM chains
GROUP BY ALL
