-- Each metric's flows.
-- Uses: overall_breakdown
SELECT metric_order, flows_count FROM overall_breakdown
