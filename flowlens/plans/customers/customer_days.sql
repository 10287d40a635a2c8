-- Every customer's totals per day.
SELECT customer_id, bucket_ts::DATE AS flow_date,
    sum(flows)::BIGINT AS total_flows, sum(if(error, flows, 0))::BIGINT AS failed_flows
FROM flow_agg GROUP BY ALL
