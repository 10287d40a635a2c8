-- All customers with their rank.
-- Uses: overall_totals
SELECT customer_id, customer_id_name, total_flows, customer_rank FROM overall_totals
