-- Each row's failed connections.
SELECT bucket_ts, customer_id, flows, if(error, flows, 0) AS failed_flows FROM flow_agg
