-- Flow rows joined to the region lookup.
SELECT bucket_ts, customer_id, flows, region_code, region_id, region_name, geo
FROM flow_agg LEFT JOIN regions ON region_code = region_id::VARCHAR
