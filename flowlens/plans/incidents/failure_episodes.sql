-- Each customer's runs of three or more mostly failing quarter hours.
WITH bad AS (
    SELECT customer_id, time_bucket(INTERVAL 15 MINUTE, bucket_ts) AS quarter_ts,
        sum(flows) AS total, sum(if(error, flows, 0)) AS failed
    FROM flow_agg GROUP BY ALL HAVING total > 0 AND failed * 2 >= total
), runs AS (
    SELECT *, epoch(quarter_ts) / 900
        - row_number() OVER (PARTITION BY customer_id ORDER BY quarter_ts) AS run
    FROM bad
), episodes AS (
    SELECT customer_id, min(quarter_ts) AS start_ts, max(quarter_ts) + INTERVAL 15 MINUTE AS end_ts,
        sum(total)::BIGINT AS total_flows, sum(failed)::BIGINT AS failed_flows
    FROM runs GROUP BY customer_id, run HAVING count(*) >= 3
)
SELECT *, (
    SELECT drop_reason FROM flow_agg AS f
    WHERE f.customer_id = e.customer_id AND bucket_ts >= start_ts AND bucket_ts < end_ts
        AND error AND drop_reason IS NOT NULL
    GROUP BY drop_reason ORDER BY sum(flows) DESC, drop_reason LIMIT 1
) AS main_reason
FROM episodes AS e
