-- The flow rows after those before 24 January 2024 have been summed to whole days.
WITH coarse AS (
    SELECT * REPLACE (date_trunc('day', bucket_ts) AS bucket_ts,
        if(contains(lower(modules), 'tlsd'), 'tlsd', '') AS modules)
    FROM flow_agg WHERE bucket_ts < TIMESTAMPTZ '2024-01-24'
)
SELECT bucket_ts, customer_id, sum(flows)::BIGINT AS flows, error, drop_reason, modules,
    region_code, max(loaded_ts) AS loaded_ts
FROM coarse GROUP BY ALL
UNION ALL
SELECT * FROM flow_agg WHERE bucket_ts >= TIMESTAMPTZ '2024-01-24'
