-- Each customer's service failures by day and for the month so far.
WITH daily AS (
    SELECT customer_id, bucket_ts::DATE AS flow_date, sum(flows) AS total_flows,
        sum(if(error AND (drop_reason = '' OR drop_reason IN (
            SELECT drop_reason FROM drop_reasons WHERE category ILIKE '%ETP Issues%'
        )), flows, 0))::BIGINT AS service_flows
    FROM flow_agg GROUP BY customer_id, flow_date
)
SELECT customer_id, flow_date, service_flows,
    (sum(service_flows) OVER so_far)::BIGINT AS month_service_flows,
    (sum(total_flows) OVER so_far)::BIGINT AS month_total_flows,
    month_service_flows * 100 > month_total_flows AS over_budget
FROM daily
WINDOW so_far AS (PARTITION BY customer_id, date_trunc('month', flow_date) ORDER BY flow_date)
