-- The failures due to the client or its application.
-- Uses: overall_breakdown
SELECT metric, flows_count, percentage FROM overall_breakdown WHERE metric_order = 5
