-- The failures due to known issues of the service.
-- Uses: overall_breakdown
SELECT metric, flows_count, percentage FROM overall_breakdown WHERE metric_order = 2
