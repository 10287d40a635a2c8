-- Each customer's day beside the same weekday a week before.
-- Uses: customer_days
WITH paired AS (
    SELECT customer_id, flow_date,
        coalesce(t.total_flows, 0) AS total_flows, coalesce(t.failed_flows, 0) AS failed_flows,
        coalesce(p.total_flows, 0) AS previous_total_flows,
        coalesce(p.failed_flows, 0) AS previous_failed_flows
    FROM customer_days AS t
    FULL JOIN (SELECT * REPLACE (flow_date + 7 AS flow_date) FROM customer_days) AS p
        USING (customer_id, flow_date)
)
SELECT *, if(total_flows > 0 AND previous_total_flows > 0, CASE sign(
        failed_flows::HUGEINT * previous_total_flows - previous_failed_flows::HUGEINT * total_flows)
    WHEN 1 THEN 'worse' WHEN -1 THEN 'better' ELSE 'same' END, 'no_comparison') AS trend
FROM paired
WHERE flow_date >= (SELECT min(flow_date) + 7 FROM customer_days)
    AND flow_date <= (SELECT max(flow_date) FROM customer_days)
