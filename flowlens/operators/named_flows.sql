-- Flow rows, once for every customer lookup row that they match, with the name that it gives.
SELECT f.*, coalesce(nullif(account, ''), customer_id::VARCHAR) AS customer_id_name
FROM flow_agg AS f LEFT JOIN customers ON customer_id = config_id
