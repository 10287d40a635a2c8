-- The board once all rows have arrived.
-- Uses: named_flows
SELECT flow_date,
    row_number() OVER (
        PARTITION BY flow_date ORDER BY total_flows DESC, customer_id, customer_id_name)::INT
        AS customer_rank,
    customer_id, customer_id_name, total_flows, failed_flows,
    if(total_flows > 0, failed_flows * 100e0 / total_flows, 0) AS percentage
FROM (
    SELECT bucket_ts::DATE AS flow_date, customer_id, customer_id_name,
        sum(flows)::BIGINT AS total_flows, sum(if(error, flows, 0))::BIGINT AS failed_flows
    FROM named_flows GROUP BY ALL
)
QUALIFY customer_rank <= 5
