-- Each customer's part of the change in the overall failure rate on 24 January 2024.
WITH sums AS (
    SELECT customer_id, sum(if(later, 0, flows))::BIGINT AS earlier_flows,
        sum(if(error AND NOT later, flows, 0))::BIGINT AS earlier_failed_flows,
        sum(if(later, flows, 0))::BIGINT AS later_flows,
        sum(if(error AND later, flows, 0))::BIGINT AS later_failed_flows
    FROM (SELECT *, bucket_ts >= '2024-01-24' AS later FROM flow_agg WHERE flows > 0)
    GROUP BY customer_id
), parts AS (
    SELECT *, earlier_flows / nullif(sum(earlier_flows) OVER (), 0) AS w0,
        later_flows / nullif(sum(later_flows) OVER (), 0) AS w1,
        earlier_failed_flows * 100e0 / nullif(earlier_flows, 0) AS r0,
        later_failed_flows * 100e0 / nullif(later_flows, 0) AS r1,
        sum(earlier_failed_flows) OVER () * 100e0 / nullif(sum(earlier_flows) OVER (), 0) AS overall
    FROM sums
)
SELECT * EXCLUDE (w0, w1, r0, r1, overall), (w0 + w1) / 2 * coalesce(r1 - r0, 0) AS rate_effect,
    (w1 - w0) * (coalesce((r0 + r1) / 2, r0, r1) - overall) AS mix_effect
FROM parts
