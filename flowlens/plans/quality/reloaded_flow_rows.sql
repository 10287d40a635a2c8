-- The flow rows that occur more than once.
SELECT bucket_ts, customer_id, flows, error, drop_reason, modules, region_code,
    count(*) AS copies, (sum(flows) - min(flows))::BIGINT AS extra_flows,
    min(loaded_ts) AS first_loaded_ts, max(loaded_ts) AS last_loaded_ts
FROM flow_agg GROUP BY ALL HAVING copies > 1
