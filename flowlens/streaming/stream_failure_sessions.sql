-- The sessions once all records have arrived.
WITH marked AS (
    SELECT *, client_ts > INTERVAL 5 MINUTE
        + lag(client_ts) OVER (PARTITION BY customer_id, drop_reason ORDER BY client_ts) AS opens
    FROM flow_records WHERE error AND client_ts IS NOT NULL AND customer_id IS NOT NULL
), numbered AS (
    SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY customer_id, drop_reason ORDER BY client_ts)
        AS burst
    FROM marked
)
SELECT customer_id, drop_reason, min(client_ts) AS first_ts, max(client_ts) AS last_ts,
    count(DISTINCT conn_id) AS connection_count
FROM numbered GROUP BY customer_id, drop_reason, burst
