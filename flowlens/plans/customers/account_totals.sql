-- Totals per account over all the ids that it owns.
WITH ids AS (
    SELECT account, config_id, coalesce(sum(flows), 0) AS total, sum(if(error, flows, 0)) AS failed
    FROM (SELECT DISTINCT * FROM customers WHERE config_id IS NOT NULL AND account <> '')
    LEFT JOIN flow_agg ON customer_id = config_id
    GROUP BY ALL
)
SELECT account, count(*) AS id_count,
    sum(total)::BIGINT AS total_flows, sum(failed)::BIGINT AS failed_flows,
    if(total_flows > 0, failed_flows * 100e0 / total_flows, 0) AS percentage,
    first(config_id ORDER BY failed DESC, config_id) FILTER (failed > 0) AS worst_customer_id
FROM ids GROUP BY account
