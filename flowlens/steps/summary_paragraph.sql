-- The default report's opening paragraph.
-- Uses: top_customers
SELECT coalesce(string_agg(customer_stats, E' \n ' ORDER BY customer_rank) || E' \n\n', '')
    AS summary
FROM top_customers
