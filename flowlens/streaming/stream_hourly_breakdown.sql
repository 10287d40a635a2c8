-- The hourly metrics once all rows have arrived.
-- Uses: counted_flows
SELECT date_trunc('hour', bucket_ts) AS hour_ts, metric_order,
    sum(counted)::BIGINT AS flows_count, sum(flows)::BIGINT AS total_flows,
    if(total_flows <> 0, flows_count * 100e0 / total_flows, 0) AS percentage
FROM counted_flows GROUP BY hour_ts, metric_order
