-- The failures due to the origin server.
-- Uses: overall_breakdown
SELECT metric, flows_count, percentage FROM overall_breakdown WHERE metric_order = 6
