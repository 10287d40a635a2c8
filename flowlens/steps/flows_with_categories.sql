-- Flow rows joined to the reason lookup.
SELECT bucket_ts, customer_id, flows, drop_reason, category
FROM flow_agg LEFT JOIN drop_reasons USING (drop_reason)
