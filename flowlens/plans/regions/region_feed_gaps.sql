-- The silences of an hour or more between two reports of a known region.
WITH reports AS (
    SELECT DISTINCT region_id, time_bucket(INTERVAL 15 MINUTE, bucket_ts) AS quarter_ts
    FROM flow_agg JOIN regions ON region_code = region_id::VARCHAR
)
SELECT region_id, quarter_ts + INTERVAL 15 MINUTE AS start_ts,
    lead(quarter_ts) OVER (PARTITION BY region_id ORDER BY quarter_ts) AS end_ts,
    ((epoch(end_ts) - epoch(start_ts)) / 900)::BIGINT AS missing_buckets
FROM reports QUALIFY missing_buckets >= 4
