-- The five busiest customers.
-- Uses: overall_totals
SELECT customer_id, customer_id_name, total_flows FROM overall_totals WHERE customer_rank <= 5
