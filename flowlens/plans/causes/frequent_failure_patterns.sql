-- The patterns with at least 1% of failed flows, by listing every subset of every module list.
-- Uses: flows_with_module_names
WITH baskets AS (
    SELECT drop_reason, region_code, list_sort(names) AS names, sum(flows) AS flows
    FROM flows_with_module_names WHERE error AND flows > 0 GROUP BY ALL
), patterns AS (
    SELECT reason AS drop_reason, code AS region_code,
        array_to_string(list_filter(names, lambda name, i: (mask >> (i - 1)) & 1 = 1), ',')
            AS module_names,
        sum(flows)::BIGINT AS failed_flows
    FROM baskets,
        unnest(range(1 << len(names))) AS masks(mask),
        unnest(if(drop_reason IS NULL, [NULL], [NULL, drop_reason])) AS reasons(reason),
        unnest(if(region_code IS NULL, [NULL], [NULL, region_code])) AS codes(code)
    GROUP BY ALL
)
SELECT *, failed_flows * 100e0 / (SELECT sum(flows) FROM baskets) AS percentage
FROM patterns
WHERE failed_flows * 100 >= (SELECT sum(flows) FROM baskets)
    AND (drop_reason IS NOT NULL OR region_code IS NOT NULL OR module_names <> '')
