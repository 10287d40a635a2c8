-- Which rows count as failed.
SELECT bucket_ts, customer_id, flows, error, error IS TRUE AS failed FROM flow_agg
