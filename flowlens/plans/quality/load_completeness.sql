-- How much of each day had been loaded some hours after its end.
WITH marked AS (
    SELECT *, bucket_ts::DATE AS flow_date,
        loaded_ts <= flow_date + to_hours(24 + wait_hours) AS loaded
    FROM flow_agg, unnest([0, 1, 6, 24, 72]) AS waits(wait_hours)
)
SELECT flow_date, wait_hours, sum(if(loaded, flows, 0))::BIGINT AS loaded_flows,
    sum(if(loaded AND error, flows, 0))::BIGINT AS loaded_failed_flows,
    if(sum(flows) > 0, loaded_flows * 100e0 / sum(flows), NULL) AS flows_percentage,
    if(sum(if(error, flows, 0)) > 0, loaded_failed_flows * 100e0 / sum(if(error, flows, 0)), NULL)
        AS failures_percentage
FROM marked GROUP BY flow_date, wait_hours
