-- Each day's five busiest customers and their rank on the day before.
-- Uses: customer_days
WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY flow_date ORDER BY total_flows DESC, customer_id) AS place
    FROM customer_days
)
SELECT t.flow_date, t.place::INT AS customer_rank, t.customer_id, t.total_flows, t.failed_flows,
    if(t.total_flows > 0, t.failed_flows * 100e0 / t.total_flows, 0) AS percentage,
    y.place AS previous_rank
FROM ranked AS t
LEFT JOIN ranked AS y ON y.customer_id = t.customer_id AND y.flow_date = t.flow_date - 1
WHERE t.place <= 5
