-- The ranked standard metrics of every customer in the default window.
-- Uses: counted_flows
WITH shares AS (
    SELECT customer_id, metric_order, sum(counted)::BIGINT AS flows_count,
        if(sum(flows) <> 0, flows_count * 100e0 / sum(flows), 0) AS percentage
    FROM counted_flows
    WHERE bucket_ts BETWEEN to_timestamp(1704153600) AND to_timestamp(1706400000)
    GROUP BY customer_id, metric_order
)
SELECT *,
    row_number() OVER (PARTITION BY customer_id ORDER BY percentage DESC, metric_order)::INT
        AS metric_rank
FROM shares
