-- Every lookup row as a key and a label.
SELECT 'customers' AS lookup_name, config_id::VARCHAR AS key_value, account AS label FROM customers
UNION ALL SELECT 'drop_reasons', drop_reason, category FROM drop_reasons
UNION ALL SELECT 'regions', region_id::VARCHAR, region_name FROM regions
