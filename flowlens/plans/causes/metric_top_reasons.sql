-- The three largest reasons per customer and category metric.
-- Uses: reason_metrics
WITH sums AS (
    SELECT customer_id, metric_order, drop_reason, sum(flows)::BIGINT AS failed_flows
    FROM flow_agg JOIN reason_metrics USING (drop_reason)
    WHERE error GROUP BY ALL HAVING failed_flows > 0
)
SELECT customer_id, metric_order,
    row_number() OVER (metric ORDER BY failed_flows DESC, drop_reason)::INT AS reason_rank,
    drop_reason, failed_flows, failed_flows * 100e0 / sum(failed_flows) OVER metric AS percentage
FROM sums
WINDOW metric AS (PARTITION BY customer_id, metric_order)
QUALIFY reason_rank <= 3
