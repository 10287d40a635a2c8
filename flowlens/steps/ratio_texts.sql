-- Each customer's printed failed and total connections.
-- Uses: overall_totals
SELECT customer_id, customer_id_name, failure_total_conns FROM overall_totals
