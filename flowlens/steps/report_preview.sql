-- The default report, put together from its pieces.
-- Uses: summary_paragraph, busiest_customer_sections
SELECT concat('From: 2024-01-02 00:00:00 To: 2024-01-28 00:00:00',
    E'\n\nTop Customer Drops(By highest flows): \n\n', summary,
    (SELECT string_agg(section, '' ORDER BY customer_rank) FROM busiest_customer_sections)
) AS report
FROM summary_paragraph
