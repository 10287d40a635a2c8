-- Each customer's summary line.
-- Uses: overall_totals
SELECT customer_id, customer_id_name,
    concat_ws(' : ', customer_id_name, failure_total_conns, percentage_text) AS customer_stats
FROM overall_totals
