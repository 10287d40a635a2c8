-- The standard metrics over all flows of all time.
-- Uses: counted_flows, standard_metrics
SELECT metric_order, metric, coalesce(sum(counted), 0)::BIGINT AS flows_count,
    coalesce(sum(flows), 0)::BIGINT AS total_flows,
    if(total_flows <> 0, flows_count * 100e0 / total_flows, 0) AS percentage
FROM standard_metrics LEFT JOIN counted_flows USING (metric_order, metric)
GROUP BY metric_order, metric
