-- Customers by failed flows, with running totals.
WITH failing AS (
    SELECT customer_id, sum(flows)::BIGINT AS total_flows,
        sum(if(error, flows, 0))::BIGINT AS failed_flows
    FROM flow_agg GROUP BY ALL HAVING failed_flows > 0
)
SELECT *, row_number() OVER worst_first AS failure_rank,
    (sum(failed_flows) OVER worst_first)::BIGINT AS running_failed_flows,
    running_failed_flows * 100e0 / sum(failed_flows) OVER () AS running_percentage
FROM failing WINDOW worst_first AS (ORDER BY failed_flows DESC, customer_id)
