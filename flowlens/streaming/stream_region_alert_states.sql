-- The alerts once all rows have arrived: the high quarter hours before one low one are one alert.
WITH rates AS (
    SELECT region_code, time_bucket(INTERVAL 15 MINUTE, bucket_ts) AS quarter_ts,
        sum(if(error, flows, 0)) * 100e0 / sum(flows) AS rate
    FROM flow_agg WHERE region_code IS NOT NULL GROUP BY ALL HAVING sum(flows) > 0
), closings AS (
    SELECT *, min(if(rate <= 20, quarter_ts, NULL)) OVER (
        PARTITION BY region_code ORDER BY quarter_ts DESC) AS closed_ts
    FROM rates
)
SELECT region_code, min(quarter_ts) AS opened_ts, closed_ts, max(rate) AS peak_percentage
FROM closings WHERE rate >= 50 GROUP BY ALL
