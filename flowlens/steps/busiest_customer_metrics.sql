-- All metrics of the five busiest customers.
-- Uses: overall_customer_breakdowns, busiest_customer_ranks
SELECT customer_rank, customer_id, customer_id_name, metric, flows_count, percentage
FROM overall_customer_breakdowns JOIN busiest_customer_ranks USING (customer_id)
