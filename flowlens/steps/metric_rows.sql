-- One labelled row per metric.
-- Uses: overall_breakdown
SELECT metric, flows_count, percentage FROM overall_breakdown
