-- Every customer's summary line in the default window.
-- Uses: customer_totals
SELECT customer_rank::INT AS customer_rank, customer_id, customer_id_name,
    customer_id_name || ' : ' || failure_total_conns || ' : '
        || printf('%.15g%%', round_even(percentage * 100, 0)::BIGINT / 100) AS customer_stats
FROM customer_totals
