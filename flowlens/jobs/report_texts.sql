-- The report of every run: the two jobs' default arguments, and each valid request.
-- Uses: report_request_validation, named_flows, counted_flows
WITH runs AS MATERIALIZED (
    SELECT 'default' AS run, 1704153600 AS start_s, 1706400000 AS end_s, 'UTC' AS zone_name
    UNION ALL SELECT 'ticket', 1705257000, 1705343400, 'Asia/Kolkata'
    UNION ALL SELECT request_id::VARCHAR, try_cast(start_epoch AS BIGINT),
        try_cast(end_epoch AS BIGINT), coalesce(time_zone, 'UTC')
    FROM report_requests JOIN report_request_validation USING (request_id) WHERE status = 'ok'
), busiest AS (
    SELECT run, start_s, end_s, customer_id, customer_id_name AS name,
        sum(if(error, flows, 0))::BIGINT AS failed, sum(flows)::BIGINT AS total,
        if(total > 0, failed * 100e0 / total, 0) AS rate,
        row_number() OVER (
            PARTITION BY run ORDER BY sum(flows) DESC, customer_id, customer_id_name) AS place
    FROM runs JOIN named_flows ON bucket_ts BETWEEN to_timestamp(start_s) AND to_timestamp(end_s)
    GROUP BY run, start_s, end_s, customer_id, customer_id_name
    QUALIFY place <= 5
), shares AS (
    SELECT run, place, metric_order, metric, sum(counted)::BIGINT AS amount,
        if(sum(flows) <> 0, amount * 100e0 / sum(flows), 0) AS percentage
    FROM busiest JOIN counted_flows USING (customer_id)
    WHERE bucket_ts BETWEEN to_timestamp(start_s) AND to_timestamp(end_s)
    GROUP BY run, place, metric_order, metric
), blocks AS (
    SELECT run, place, array_to_string(list(
        printf(E' %s \n %d:%.15g%% \n\n', metric, amount,
            round_even(percentage * 100, 0)::BIGINT / 100)
        ORDER BY percentage DESC, metric_order)[1:3], '') AS causes
    FROM shares GROUP BY run, place
), bodies AS (
    SELECT run,
        string_agg(printf('%s : %d/%d : %.15g%%', name, failed, total,
            round_even(rate * 100, 0)::BIGINT / 100), E' \n ' ORDER BY place)
        || E' \n\n' || string_agg(name || E' \n\n' || causes, '' ORDER BY place) AS body
    FROM busiest JOIN blocks USING (run, place) GROUP BY run
)
SELECT run, concat('From: ', timezone(zone_name, to_timestamp(start_s)),
    ' To: ', timezone(zone_name, to_timestamp(end_s)),
    E'\n\nTop Customer Drops(By highest flows): \n\n', body) AS report
FROM runs LEFT JOIN bodies USING (run)
