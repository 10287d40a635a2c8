-- The five busiest customers of the default window.
-- Uses: customer_lines
SELECT * FROM customer_lines WHERE customer_rank <= 5
