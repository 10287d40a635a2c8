-- Each customer's totals over the 24 hours up to each of its buckets.
SELECT DISTINCT customer_id, bucket_ts, (sum(flows) OVER past_day)::BIGINT AS total_flows,
    (sum(if(error, flows, 0)) OVER past_day)::BIGINT AS failed_flows,
    if(total_flows > 0, failed_flows * 100e0 / total_flows, 0) AS percentage
FROM flow_agg
WINDOW past_day AS (PARTITION BY customer_id ORDER BY bucket_ts RANGE INTERVAL 24 HOUR PRECEDING)
