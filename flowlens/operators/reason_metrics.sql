-- The category metrics that each reason falls under.
-- Uses: standard_metrics
SELECT DISTINCT drop_reason, metric_order
FROM drop_reasons JOIN standard_metrics ON contains(lower(category), lower(phrase))
WHERE drop_reason IS NOT NULL
