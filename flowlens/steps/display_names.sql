-- The name that each customer lookup row gives.
SELECT *, coalesce(nullif(account, ''), config_id::VARCHAR) AS customer_id_name FROM customers
