-- Each day's rows and faults.
SELECT bucket_ts::DATE AS flow_date, count(*) AS row_count,
    count(*) FILTER (error IS NULL) AS null_error,
    count(*) FILTER (flows <= 0) AS no_flows,
    count(*) FILTER (epoch_us(bucket_ts) % 900000000 <> 0) AS off_bucket,
    count(*) FILTER (error AND drop_reason IS NULL) AS failed_null_reason,
    count(*) FILTER (NOT error AND drop_reason <> '') AS reason_without_error,
    count(*) FILTER (coalesce(modules, '') = '') AS no_modules,
    count(*) FILTER (NOT regexp_full_match(coalesce(region_code, ''), '0|[1-9][0-9]*'))
        AS odd_region,
    count(*) FILTER (loaded_ts < bucket_ts) AS loaded_early
FROM flow_agg GROUP BY ALL
