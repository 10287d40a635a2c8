-- Every outage's hit customers.
WITH cells AS (
    SELECT region_code, date_trunc('hour', bucket_ts) AS hour_ts, customer_id,
        sum(flows) AS total, sum(if(error, flows, 0)) AS failed,
        total > 0 AND failed * 2 >= total AS hit
    FROM flow_agg WHERE region_code IS NOT NULL GROUP BY region_code, hour_ts, customer_id
), down AS (
    SELECT region_code, hour_ts,
        epoch(hour_ts) / 3600 - row_number() OVER (PARTITION BY region_code ORDER BY hour_ts) AS run
    FROM cells GROUP BY region_code, hour_ts
    HAVING count(*) FILTER (hit) >= greatest(3, count(*) FILTER (total > 0) / 2)
), outages AS (
    SELECT region_code, run, min(hour_ts) AS start_ts, max(hour_ts) + INTERVAL 1 HOUR AS end_ts
    FROM down GROUP BY ALL
)
SELECT region_code, start_ts, customer_id, end_ts,
    sum(total)::BIGINT AS total_flows, sum(failed)::BIGINT AS failed_flows,
    count(*) OVER (PARTITION BY region_code, start_ts) AS hit_customers
FROM outages JOIN cells USING (region_code)
WHERE hour_ts >= start_ts AND hour_ts < end_ts
GROUP BY region_code, start_ts, customer_id, end_ts HAVING bool_or(hit)
