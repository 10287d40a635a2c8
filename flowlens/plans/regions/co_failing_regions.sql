-- The pairs of regions whose hourly failure rates correlate.
WITH rates AS (
    SELECT region_code, date_trunc('hour', bucket_ts) AS hour_ts,
        sum(if(error, flows, 0)) / sum(flows) AS rate
    FROM flow_agg GROUP BY ALL HAVING sum(flows) > 0
)
SELECT a.region_code AS region_a, b.region_code AS region_b,
    count(*) AS shared_hours, corr(a.rate, b.rate) AS correlation
FROM rates AS a JOIN rates AS b ON a.hour_ts = b.hour_ts AND a.region_code < b.region_code
GROUP BY ALL
HAVING shared_hours >= 24 AND correlation >= 0.2
    AND min(a.rate) < max(a.rate) AND min(b.rate) < max(b.rate)
