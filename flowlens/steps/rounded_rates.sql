-- Each customer's failure rate before and after rounding.
-- Uses: overall_totals
SELECT customer_id, customer_id_name, percentage, rounded_percentage FROM overall_totals
