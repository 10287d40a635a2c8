-- Every customer's three leading metrics.
-- Uses: overall_customer_breakdowns
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY percentage DESC, metric_order)::INT
        AS metric_rank,
    metric, flows_count, percentage
FROM overall_customer_breakdowns QUALIFY metric_rank <= 3
