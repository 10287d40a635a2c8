-- Each customer's failed connections.
-- Uses: overall_totals
SELECT customer_id, customer_id_name, failed_flows AS false_conns FROM overall_totals
