-- Each day's failed flows by the set of metrics that they count under.
-- Uses: reason_metrics
WITH by_reason AS (
    SELECT drop_reason, list(metric_order) AS numbers FROM reason_metrics GROUP BY ALL
)
SELECT bucket_ts::DATE AS flow_date,
    array_to_string(list_sort(coalesce(numbers, []) || CASE
        WHEN drop_reason = '' AND modules ILIKE '%tlsd%' THEN [3, 4]
        WHEN drop_reason = '' THEN [3]
        ELSE []
    END), ',') AS metrics,
    sum(flows)::BIGINT AS failed_flows, count(DISTINCT customer_id) AS customer_count
FROM flow_agg LEFT JOIN by_reason USING (drop_reason)
WHERE error GROUP BY ALL
