-- Every customer's summary, with the line that it is written as.
-- Uses: customer_lines
SELECT customer_id, customer_id_name, customer_stats, array_to_string([
    replace(replace(replace(replace(field, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r')
    FOR field IN [customer_id::VARCHAR, customer_id_name, customer_stats]], chr(9)) AS line
FROM customer_lines
