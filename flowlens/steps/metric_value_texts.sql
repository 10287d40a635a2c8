-- Each customer's printed metrics.
-- Uses: overall_customer_breakdowns
SELECT customer_id, metric,
    printf('%d:%.15g%%', flows_count, round_even(percentage * 100, 0)::BIGINT / 100) AS value
FROM overall_customer_breakdowns
