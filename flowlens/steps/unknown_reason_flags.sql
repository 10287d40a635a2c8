-- Which rows have no known reason.
SELECT bucket_ts, customer_id, flows, drop_reason, (drop_reason = '') IS TRUE AS unknown_reason
FROM flow_agg
