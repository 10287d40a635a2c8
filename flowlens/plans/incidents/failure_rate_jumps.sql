-- The runs of hours whose overall failure rate is far above the previous week's median.
WITH hourly AS (
    SELECT floor(epoch(bucket_ts) / 3600)::BIGINT AS slot, sum(flows) AS total,
        sum(if(error, flows, 0)) AS failed, failed * 100e0 / total AS rate
    FROM flow_agg WHERE flows > 0 GROUP BY slot
), flagged AS (
    SELECT *, quantile_cont(rate, [0.25, 0.5, 0.75]) OVER past_week AS q,
        count(*) OVER past_week >= 24 AND rate > q[2] + greatest(3 * (q[3] - q[1]), 5) AS high
    FROM hourly WINDOW past_week AS (ORDER BY slot RANGE BETWEEN 168 PRECEDING AND 1 PRECEDING)
), jumps AS (
    SELECT min(slot) AS opening, max(slot) + 1 AS closing,
        sum(total) AS jump_total, sum(failed) AS jump_failed
    FROM (SELECT *, slot - row_number() OVER (ORDER BY slot) AS run FROM flagged WHERE high)
    GROUP BY run
)
SELECT to_timestamp(opening * 3600) AS start_ts, to_timestamp(closing * 3600) AS end_ts,
    jump_failed * 100e0 / jump_total AS percentage,
    coalesce(sum(failed) * 100e0 / sum(total), 0) AS baseline_percentage,
    jump_failed - jump_total * baseline_percentage / 100 AS excess_failed_flows
FROM jumps LEFT JOIN flagged ON NOT high AND slot BETWEEN opening - 24 AND opening - 1
GROUP BY opening, closing, jump_total, jump_failed
HAVING percentage - baseline_percentage >= 1
