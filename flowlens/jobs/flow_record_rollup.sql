-- Distinct connections counted per quarter hour, customer, route and outcome.
SELECT time_bucket(INTERVAL 15 MINUTE, client_ts) AS bucket_ts, customer_id, count(*) AS flows,
    error, drop_reason, modules, region_code
FROM (SELECT DISTINCT * EXCLUDE (received_ts) FROM flow_records)
WHERE client_ts IS NOT NULL AND customer_id IS NOT NULL
GROUP BY ALL
