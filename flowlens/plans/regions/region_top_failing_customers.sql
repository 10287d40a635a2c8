-- Each region's five customers with the most failures, and their rate elsewhere.
WITH pairs AS (
    SELECT region_code, customer_id,
        sum(flows)::BIGINT AS total_flows, sum(if(error, flows, 0))::BIGINT AS failed_flows
    FROM flow_agg WHERE region_code IS NOT NULL GROUP BY ALL
)
SELECT region_code,
    row_number() OVER (PARTITION BY region_code ORDER BY failed_flows DESC, customer_id)::INT
        AS failure_rank,
    customer_id, total_flows, failed_flows,
    if(total_flows > 0, failed_flows * 100e0 / total_flows, 0) AS percentage, (
        SELECT if(sum(o.total_flows) > 0, sum(o.failed_flows) * 100e0 / sum(o.total_flows), NULL)
        FROM pairs AS o WHERE o.customer_id = p.customer_id AND o.region_code <> p.region_code
    ) AS elsewhere_percentage
FROM pairs AS p WHERE failed_flows > 0
QUALIFY failure_rank <= 5
