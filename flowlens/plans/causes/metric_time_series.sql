-- The standard metrics for every quarter hour of the default window.
-- Uses: counted_flows, standard_metrics
WITH grid AS (
    SELECT to_timestamp(seconds) AS quarter_ts, metric_order
    FROM generate_series(1704153600, 1706400000, 900) AS quarters(seconds), standard_metrics
), sums AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, bucket_ts) AS quarter_ts, metric_order,
        sum(counted) AS counted, sum(flows) AS flows
    FROM counted_flows
    WHERE bucket_ts BETWEEN to_timestamp(1704153600) AND to_timestamp(1706400000)
    GROUP BY ALL
)
SELECT quarter_ts, metric_order, coalesce(counted, 0)::BIGINT AS flows_count,
    coalesce(flows, 0)::BIGINT AS total_flows,
    if(total_flows <> 0, flows_count * 100e0 / total_flows, 0) AS percentage
FROM grid LEFT JOIN sums USING (quarter_ts, metric_order)
