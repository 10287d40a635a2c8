-- The known customers without a success since 24 January 2024.
SELECT config_id AS customer_id,
    max(bucket_ts) FILTER (flows > 0 AND error IS NOT TRUE) AS last_success_ts,
    sum(if(error AND bucket_ts >= '2024-01-24', flows, 0))::BIGINT AS recent_failed_flows,
    sum(if(bucket_ts < '2024-01-24', flows, 0))::BIGINT AS earlier_flows
FROM (SELECT DISTINCT config_id FROM customers WHERE config_id IS NOT NULL)
LEFT JOIN flow_agg AS f ON f.customer_id = config_id
GROUP BY config_id
HAVING last_success_ts IS NULL OR last_success_ts < '2024-01-24'
