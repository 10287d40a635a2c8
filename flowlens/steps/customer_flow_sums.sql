-- Each customer's connections.
-- Uses: overall_totals
SELECT customer_id, customer_id_name, total_flows AS total_conns FROM overall_totals
