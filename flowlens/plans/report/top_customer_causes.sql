-- The three leading causes of each of the five busiest customers.
-- Uses: top_customers, customer_causes
SELECT customer_rank, metric_rank, customer_id, customer_id_name, metric, flows_count, value
FROM top_customers JOIN customer_causes USING (customer_id)
