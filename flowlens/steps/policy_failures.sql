-- The connections dropped by policy.
-- Uses: overall_breakdown
SELECT metric, flows_count, percentage FROM overall_breakdown WHERE metric_order = 7
