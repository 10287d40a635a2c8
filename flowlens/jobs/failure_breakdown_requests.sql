-- The standard metrics for every valid support request.
-- Uses: valid_breakdown_requests, counted_flows, standard_metrics
WITH buckets AS (
    SELECT customer_id, epoch_us(bucket_ts) AS micros, metric_order,
        sum(counted) AS counted, sum(flows) AS flows
    FROM counted_flows GROUP BY micros, metric_order, ROLLUP (customer_id)
), members AS (
    SELECT request_id, start_epoch::HUGEINT * 1000000 AS low, end_epoch::HUGEINT * 1000000 AS high,
        unnest(coalesce(ids, [NULL])) AS member
    FROM valid_breakdown_requests
), pooled AS (
    SELECT request_id, metric_order, sum(counted) AS counted, sum(flows) AS flows
    FROM members JOIN buckets
        ON member IS NOT DISTINCT FROM customer_id AND micros BETWEEN low AND high
    GROUP BY ALL
)
SELECT request_id, metric_order, coalesce(counted, 0)::BIGINT AS flows_count,
    if(flows <> 0, flows_count * 100e0 / flows, 0) AS percentage
FROM (SELECT * FROM valid_breakdown_requests, standard_metrics)
LEFT JOIN pooled USING (request_id, metric_order)
