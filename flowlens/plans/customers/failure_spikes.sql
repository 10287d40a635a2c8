-- The customer hours whose failure rate is far above the previous week's.
WITH hourly AS (
    SELECT customer_id, date_trunc('hour', bucket_ts) AS hour_ts,
        sum(flows)::BIGINT AS total_flows, sum(if(error, flows, 0))::BIGINT AS failed_flows,
        failed_flows * 100e0 / total_flows AS percentage
    FROM flow_agg GROUP BY customer_id, hour_ts HAVING total_flows > 0
)
SELECT *, count(*) OVER past_week AS baseline_hours,
    avg(percentage) OVER past_week + 3 * greatest(1, stddev_samp(percentage) OVER past_week)
        AS threshold
FROM hourly
WINDOW past_week AS (PARTITION BY customer_id ORDER BY hour_ts
    RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
QUALIFY baseline_hours >= 24 AND percentage > threshold
