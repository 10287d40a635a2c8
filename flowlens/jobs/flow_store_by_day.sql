-- What each day of the store holds.
SELECT bucket_ts::DATE AS flow_date, count(*) AS row_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(flows)::BIGINT AS total_flows, sum(if(error, flows, 0))::BIGINT AS failed_flows,
    min(bucket_ts) AS first_bucket_ts, max(bucket_ts) AS last_bucket_ts
FROM flow_agg GROUP BY ALL
