-- Totals per region, per geo and overall.
WITH located AS (
    SELECT *, coalesce((SELECT min(geo) FROM regions WHERE region_id::VARCHAR = region_code),
        'unknown') AS geo
    FROM flow_agg
)
SELECT CASE grouping(geo, region_code) WHEN 0 THEN 'region' WHEN 1 THEN 'geo' ELSE 'all' END
        AS rollup_level,
    geo, region_code, coalesce(sum(flows), 0)::BIGINT AS total_flows,
    coalesce(sum(flows) FILTER (error), 0)::BIGINT AS failed_flows,
    if(total_flows > 0, failed_flows * 100e0 / total_flows, 0) AS percentage,
    count(DISTINCT customer_id) FILTER (error AND flows > 0) AS affected_customers
FROM located GROUP BY ROLLUP (geo, region_code)
