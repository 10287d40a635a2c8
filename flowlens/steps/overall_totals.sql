-- Every named customer's totals, texts and rank over all time.
-- Uses: named_flows
SELECT customer_id, customer_id_name,
    sum(flows)::BIGINT AS total_flows, sum(if(error, flows, 0))::BIGINT AS failed_flows,
    if(total_flows > 0, failed_flows * 100e0 / total_flows, 0) AS percentage,
    round_even(percentage * 100, 0)::BIGINT / 100 AS rounded_percentage,
    printf('%.15g%%', rounded_percentage) AS percentage_text,
    failed_flows || '/' || total_flows AS failure_total_conns,
    row_number() OVER (ORDER BY sum(flows) DESC, customer_id, customer_id_name) AS customer_rank
FROM named_flows GROUP BY customer_id, customer_id_name
