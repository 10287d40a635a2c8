-- Flow rows joined to the customer lookup.
SELECT bucket_ts, customer_id, flows, account
FROM flow_agg LEFT JOIN customers ON customer_id = config_id
