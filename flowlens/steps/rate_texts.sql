-- Each customer's printed failure rate.
-- Uses: overall_totals
SELECT customer_id, customer_id_name, percentage_text FROM overall_totals
