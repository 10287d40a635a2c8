-- Every customer's standard metrics over all time.
-- Uses: counted_flows
SELECT customer_id, metric_order, metric, sum(counted)::BIGINT AS flows_count,
    if(sum(flows) <> 0, flows_count * 100e0 / sum(flows), 0) AS percentage
FROM counted_flows GROUP BY customer_id, metric_order, metric
