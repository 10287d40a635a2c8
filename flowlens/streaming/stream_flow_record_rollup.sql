-- The counts once all records have arrived.
-- Uses: flow_record_rollup
SELECT customer_id, bucket_ts, sum(flows)::BIGINT AS total_flows,
    sum(if(error, flows, 0))::BIGINT AS failed_flows,
    sum(if(error AND drop_reason = '', flows, 0))::BIGINT AS unknown_flows
FROM flow_record_rollup GROUP BY ALL
