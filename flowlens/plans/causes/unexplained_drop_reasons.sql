-- The reasons whose failures no metric counts.
-- Uses: reason_metrics
WITH unexplained AS (
    SELECT drop_reason, sum(flows)::BIGINT AS failed_flows,
        count(DISTINCT customer_id) AS customer_count
    FROM flow_agg ANTI JOIN reason_metrics USING (drop_reason)
    WHERE error AND drop_reason IS DISTINCT FROM '' GROUP BY ALL
), judged AS (
    SELECT drop_reason, CASE
        WHEN drop_reason IS NULL THEN 'null_reason'
        WHEN drop_reason IN (SELECT drop_reason FROM drop_reasons) THEN 'other_category'
        ELSE 'not_in_lookup'
    END AS problem, failed_flows, customer_count
    FROM unexplained
)
SELECT *, (
    SELECT min(d.drop_reason) FROM drop_reasons AS d
    WHERE problem = 'not_in_lookup'
        AND lower(trim(d.drop_reason, ' ')) = lower(trim(judged.drop_reason, ' '))
) AS similar_reason
FROM judged
