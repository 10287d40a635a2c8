-- Each user rule's flows and share per day.
-- Uses: joined_flows
SELECT rule_id, bucket_ts::DATE AS flow_date, rule_set, metric,
    sum(if(error
        AND (category_text IS NULL OR contains(lower(category), lower(category_text)))
        AND (modules_text IS NULL OR contains(lower(modules), lower(modules_text)))
        AND (reason_equals IS NULL OR drop_reason = reason_equals),
        flows, 0))::BIGINT AS flows_count,
    if(sum(flows) <> 0, flows_count * 100e0 / sum(flows), 0) AS percentage
FROM joined_flows, metric_rules
GROUP BY rule_id, flow_date, rule_set, metric
