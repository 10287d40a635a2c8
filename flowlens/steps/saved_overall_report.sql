-- The report on all flows of all time.
-- Uses: busiest_customer_ranks, summary_lines, leading_metrics, metric_value_texts
WITH blocks AS (
    SELECT customer_id,
        string_agg(' ' || metric || E' \n ' || value || E' \n\n', '' ORDER BY metric_rank) AS causes
    FROM leading_metrics JOIN metric_value_texts USING (customer_id, metric) GROUP BY customer_id
), pieces AS (
    SELECT string_agg(customer_stats, E' \n ' ORDER BY customer_rank) || E' \n\n'
        || string_agg(customer_id_name || E' \n\n' || causes, '' ORDER BY customer_rank) AS body
    FROM busiest_customer_ranks
    JOIN summary_lines USING (customer_id, customer_id_name) JOIN blocks USING (customer_id)
)
SELECT concat('From: ', to_timestamp(coalesce(floor(epoch(min(bucket_ts))), 0))::TIMESTAMP,
    ' To: ', to_timestamp(coalesce(ceil(epoch(max(bucket_ts))), 0))::TIMESTAMP,
    E'\n\nTop Customer Drops(By highest flows): \n\n', (SELECT body FROM pieces)) AS report
FROM flow_agg
