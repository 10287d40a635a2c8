-- The totals of every customer's bucket after the latest exports have replaced theirs.
-- Uses: flow_export_ingest
WITH winners AS (
    SELECT customer_id, bucket_ts, flows, error, file_name AS source_file
    FROM flow_export_ingest JOIN flow_exports USING (line_id)
    WHERE status = 'ok'
    QUALIFY file_name = max(file_name) OVER (PARTITION BY customer_id, bucket_ts)
), merged AS (
    SELECT * FROM winners
    UNION ALL
    SELECT customer_id, bucket_ts, flows, error, NULL
    FROM flow_agg ANTI JOIN winners USING (customer_id, bucket_ts)
)
SELECT customer_id, bucket_ts, count(*) AS row_count, sum(flows)::BIGINT AS total_flows,
    sum(if(error, flows, 0))::BIGINT AS failed_flows, max(source_file) AS source_file
FROM merged GROUP BY customer_id, bucket_ts
