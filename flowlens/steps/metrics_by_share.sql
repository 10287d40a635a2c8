-- The metrics by rank, as reports print them.
-- Uses: overall_breakdown
SELECT row_number() OVER (ORDER BY percentage DESC, metric_order)::INT AS metric_rank, metric,
    printf('%d:%.15g%%', flows_count, round_even(percentage * 100, 0)::BIGINT / 100) AS value
FROM overall_breakdown
