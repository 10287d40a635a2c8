-- The default window's joined rows with the metrics that each counts under.
-- Uses: joined_flows
SELECT bucket_ts, customer_id, flows, error, modules, category, drop_reason,
    if(error, concat_ws(',',
        if(category ILIKE '%Customer Configuration Not Complete%', '1', NULL),
        if(category ILIKE '%ETP Issues%', '2', NULL),
        if(drop_reason = '', '3', NULL),
        if(drop_reason = '' AND modules ILIKE '%tlsd%', '4', NULL),
        if(category ILIKE '%Client/Application Issues%', '5', NULL),
        if(category ILIKE '%Origin Issues%', '6', NULL),
        if(category ILIKE '%Valid Policy Drops%', '7', NULL)
    ), '') AS metrics
FROM joined_flows
WHERE bucket_ts BETWEEN to_timestamp(1704153600) AND to_timestamp(1706400000)
