-- The flow rows of the five busiest customers.
-- Uses: busiest_customers
SELECT customer_id, * EXCLUDE (customer_id)
FROM flow_agg SEMI JOIN busiest_customers USING (customer_id)
