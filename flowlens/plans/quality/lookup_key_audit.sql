-- The keys in use that their lookup lacks or repeats.
WITH used(lookup_name, key_value, flows) AS (
    SELECT 'customers', customer_id::VARCHAR, flows FROM flow_agg
    UNION ALL SELECT 'drop_reasons', drop_reason, flows FROM flow_agg
    UNION ALL SELECT 'regions', region_code, flows FROM flow_agg
), listed(name, listed_key) AS (
    SELECT 'customers', config_id::VARCHAR FROM customers
    UNION ALL SELECT 'drop_reasons', drop_reason FROM drop_reasons
    UNION ALL SELECT 'regions', region_id::VARCHAR FROM regions
), counted AS (
    SELECT lookup_name, key_value,
        (SELECT count(*) FROM listed WHERE name = lookup_name AND listed_key = key_value)
            AS lookup_rows,
        count(*) AS flow_rows, sum(flows)::BIGINT AS total_flows
    FROM used WHERE key_value IS NOT NULL GROUP BY lookup_name, key_value
)
SELECT *, if(lookup_rows > 1, total_flows * (lookup_rows - 1), 0) AS extra_flows
FROM counted WHERE lookup_rows <> 1
