-- Each joined row once per metric, with the flows that the metric counts of it.
-- Uses: joined_flows, standard_metrics
SELECT bucket_ts, customer_id, flows, metric_order, metric,
    if(error AND CASE metric_order
        WHEN 3 THEN drop_reason = ''
        WHEN 4 THEN drop_reason = '' AND contains(lower(modules), 'tlsd')
        ELSE contains(lower(category), lower(phrase))
    END, flows, 0) AS counted
FROM joined_flows, standard_metrics
