-- uses: legs_with_inbound
SELECT icao_empresa, count(*) AS connections,
       count(*) FILTER (inbound_arrival_delay > 15) AS late_inbound,
       count(*) FILTER (inbound_arrival_delay > 15 AND delay > 15) AS late_after_late,
       count(*) FILTER (inbound_arrival_delay <= 15 AND delay > 15) AS late_after_punctual
FROM legs_with_inbound
WHERE inbound_id IS NOT NULL
GROUP BY ALL
