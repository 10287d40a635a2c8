-- The failures without a known reason that passed the TLS module.
-- Uses: overall_breakdown
SELECT metric, flows_count, percentage FROM overall_breakdown WHERE metric_order = 4
