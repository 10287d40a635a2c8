-- The default report's blocks.
-- Uses: top_customers, customer_report_sections
SELECT customer_rank, section
FROM top_customers JOIN customer_report_sections USING (customer_id, customer_id_name)
