-- The five busiest customers with their places.
-- Uses: overall_totals
SELECT customer_rank::INT AS customer_rank, customer_id, customer_id_name, total_flows, failed_flows
FROM overall_totals WHERE customer_rank <= 5
