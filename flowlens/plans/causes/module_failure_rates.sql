-- Each day's failure rates with and without each module.
-- Uses: flows_with_module_names
WITH day_modules AS (
    SELECT DISTINCT bucket_ts::DATE AS flow_date, unnest(names) AS module_name
    FROM flows_with_module_names
), sides AS (
    SELECT flow_date, module_name, flows, error, list_contains(names, module_name) AS passed
    FROM day_modules JOIN flows_with_module_names ON flow_date = bucket_ts::DATE
)
SELECT flow_date, module_name, sum(if(passed, flows, 0))::BIGINT AS total_flows,
    sum(if(passed AND error, flows, 0))::BIGINT AS failed_flows,
    if(total_flows > 0, failed_flows * 100e0 / total_flows, 0) AS percentage,
    if(sum(if(passed, 0, flows)) > 0,
        sum(if(error AND NOT passed, flows, 0)) * 100e0 / sum(if(passed, 0, flows)), NULL)
        AS percentage_without
FROM sides GROUP BY flow_date, module_name
