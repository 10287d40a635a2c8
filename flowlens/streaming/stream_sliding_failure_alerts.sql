-- The alerts once all rows have arrived.
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, bucket_ts) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM flow_agg
)
SELECT customer_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    sum(flows)::BIGINT AS total_flows, sum(if(error, flows, 0))::BIGINT AS failed_flows,
    failed_flows * 100e0 / total_flows AS percentage
FROM placed GROUP BY customer_id, window_start
HAVING total_flows >= 100 AND failed_flows * 2 >= total_flows
