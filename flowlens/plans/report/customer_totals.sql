-- Every customer's totals and rank in the default window.
-- Uses: named_flows
SELECT customer_id, customer_id_name,
    sum(if(error, flows, 0))::BIGINT AS false_conns,
    sum(flows)::BIGINT AS total_conns,
    false_conns || '/' || total_conns AS failure_total_conns,
    if(total_conns > 0, false_conns * 100e0 / total_conns, 0) AS percentage,
    row_number() OVER (ORDER BY sum(flows) DESC, customer_id, customer_id_name) AS customer_rank
FROM named_flows
WHERE bucket_ts BETWEEN to_timestamp(1704153600) AND to_timestamp(1706400000)
GROUP BY customer_id, customer_id_name
