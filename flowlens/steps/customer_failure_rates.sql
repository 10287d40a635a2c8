-- Each customer's failure rate.
-- Uses: overall_totals
SELECT customer_id, customer_id_name, percentage FROM overall_totals
