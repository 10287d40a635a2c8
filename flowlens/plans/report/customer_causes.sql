-- Every customer's three leading metrics in the default window, as reports print them.
-- Uses: customer_breakdowns, standard_metrics
SELECT customer_id, metric_rank, metric, flows_count,
    printf('%d:%.15g%%', flows_count, round_even(percentage * 100, 0)::BIGINT / 100) AS value
FROM customer_breakdowns JOIN standard_metrics USING (metric_order)
WHERE metric_rank <= 3
