-- Each file's receipt once all lines have arrived.
-- Uses: flow_export_ingest
SELECT file_name, count(*) FILTER (status = 'ok') AS ok_lines,
    count(*) FILTER (status = 'bad_shape') AS bad_shape_lines,
    count(*) FILTER (status = 'bad_value') AS bad_value_lines,
    coalesce(sum(flows), 0)::BIGINT AS total_flows,
    sum(if(error, flows, 0))::BIGINT AS failed_flows,
    min(bucket_ts) AS first_bucket_ts, max(bucket_ts) AS last_bucket_ts
FROM flow_export_ingest JOIN flow_exports USING (line_id) GROUP BY ALL
