-- The customer days with at least 5% possible TLS interception.
WITH marked AS (
    SELECT *, bucket_ts::DATE AS flow_date,
        error AND drop_reason = '' AND modules ILIKE '%tlsd%' AS suspect
    FROM flow_agg
), daily AS (
    SELECT customer_id, flow_date, sum(if(suspect, flows, 0))::BIGINT AS suspect_flows,
        sum(flows)::BIGINT AS total_flows
    FROM marked GROUP BY ALL
), main_regions AS (
    SELECT customer_id, flow_date, region_code AS top_region_code
    FROM marked WHERE suspect AND region_code IS NOT NULL
    GROUP BY customer_id, flow_date, region_code
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, flow_date ORDER BY sum(flows) DESC, region_code) = 1
)
SELECT daily.*, suspect_flows * 100e0 / total_flows AS percentage, top_region_code
FROM daily LEFT JOIN main_regions USING (customer_id, flow_date)
WHERE total_flows > 0 AND suspect_flows * 20 >= total_flows
