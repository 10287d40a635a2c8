-- The drafts that were never accepted, with their last attempt.
SELECT draft_id, ticket, count(DISTINCT attempt_id) AS attempts,
    max(attempted_ts) AS last_attempt_ts,
    first(http_status ORDER BY attempted_ts DESC, attempt_id DESC) AS last_status
FROM comment_drafts LEFT JOIN post_attempts USING (draft_id)
WHERE ticket <> '' AND content IS NOT NULL
GROUP BY draft_id, ticket
HAVING count(*) FILTER (http_status < 400) = 0
