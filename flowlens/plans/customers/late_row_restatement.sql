-- The customer days with late rows, as reported and as they ended.
WITH marked AS (
    SELECT *, bucket_ts::DATE AS flow_date, loaded_ts <= flow_date + INTERVAL 25 HOUR AS seen
    FROM flow_agg
), daily AS (
    SELECT flow_date, customer_id, sum(if(seen, flows, 0))::BIGINT AS reported_flows,
        sum(if(seen AND error, flows, 0))::BIGINT AS reported_failed_flows,
        sum(flows)::BIGINT AS final_flows, sum(if(error, flows, 0))::BIGINT AS final_failed_flows,
        bool_or(seen) AS any_seen, bool_and(seen) AS all_seen
    FROM marked GROUP BY ALL
)
SELECT * EXCLUDE (any_seen, all_seen),
    if(any_seen, row_number() OVER (
        PARTITION BY flow_date, any_seen ORDER BY reported_flows DESC, customer_id), NULL)
        AS reported_rank,
    row_number() OVER (PARTITION BY flow_date ORDER BY final_flows DESC, customer_id) AS final_rank
FROM daily QUALIFY NOT all_seen
