-- Each metric's share.
-- Uses: overall_breakdown
SELECT metric_order, total_flows, percentage FROM overall_breakdown
