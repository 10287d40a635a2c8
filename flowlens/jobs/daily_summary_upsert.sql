-- The daily summary made in one go.
SELECT customer_id, bucket_ts::DATE AS flow_date,
    sum(flows)::BIGINT AS total_flows, sum(if(error, flows, 0))::BIGINT AS failed_flows,
    count(DISTINCT loaded_ts::DATE) AS load_count, max(loaded_ts) AS last_loaded_ts
FROM flow_agg GROUP BY ALL
