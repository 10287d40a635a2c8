-- The standard metrics over all customers in the default window.
-- Uses: counted_flows, standard_metrics
WITH shares AS (
    SELECT m.metric_order, m.metric, coalesce(sum(counted), 0)::BIGINT AS flows_count,
        if(sum(flows) <> 0, flows_count * 100e0 / sum(flows), 0) AS percentage
    FROM standard_metrics AS m
    LEFT JOIN counted_flows AS c ON c.metric_order = m.metric_order
        AND bucket_ts BETWEEN to_timestamp(1704153600) AND to_timestamp(1706400000)
    GROUP BY m.metric_order, m.metric
)
SELECT metric_order, metric, flows_count,
    printf('%d:%.15g%%', flows_count, round_even(percentage * 100, 0)::BIGINT / 100) AS value,
    row_number() OVER (ORDER BY percentage DESC, metric_order)::INT AS metric_rank
FROM shares
