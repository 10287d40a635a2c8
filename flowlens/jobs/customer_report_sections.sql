-- Every customer's text block for the default window.
-- Uses: customer_totals, customer_causes
SELECT customer_id, customer_id_name, customer_id_name || E' \n\n'
    || string_agg(' ' || metric || E' \n ' || value || E' \n\n', '' ORDER BY metric_rank) AS section
FROM customer_totals JOIN customer_causes USING (customer_id)
GROUP BY customer_id, customer_id_name
