-- Flow rows, once for every reason and region lookup row that they match.
SELECT f.*, d.category
FROM flow_agg AS f
LEFT JOIN drop_reasons AS d ON f.drop_reason = d.drop_reason
LEFT JOIN regions AS r ON f.region_code = r.region_id::VARCHAR
