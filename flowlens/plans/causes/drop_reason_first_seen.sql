-- When and where each reason first appeared, and how many customers it reached.
WITH failures AS (
    SELECT *, min(bucket_ts) OVER (PARTITION BY drop_reason) AS first_ts
    FROM flow_agg WHERE error AND flows > 0 AND drop_reason <> ''
)
SELECT drop_reason, first_ts, max(bucket_ts) AS last_ts,
    min(region_code) FILTER (bucket_ts = first_ts) AS first_region_code,
    sum(flows)::BIGINT AS failed_flows, count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT customer_id) FILTER (bucket_ts < first_ts + INTERVAL 24 HOUR)
        AS first_day_customers
FROM failures GROUP BY drop_reason, first_ts
