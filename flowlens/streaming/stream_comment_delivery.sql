-- Each draft's status once all drafts and attempts have arrived.
SELECT draft_id, ticket,
    min(attempted_ts) FILTER (
        http_status < 400 AND attempted_ts BETWEEN saved_ts AND saved_ts + INTERVAL 1 HOUR
    ) AS accepted_ts,
    accepted_ts IS NULL AS overdue
FROM comment_drafts LEFT JOIN post_attempts USING (draft_id)
WHERE ticket <> '' AND content IS NOT NULL
GROUP BY draft_id, ticket
