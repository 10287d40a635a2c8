-- The comments that a ticket accepted more than once.
-- Uses: comment_outbox
SELECT ticket, min(draft_id) AS first_draft_id, count(DISTINCT draft_id) AS draft_count,
    count(DISTINCT attempt_id) AS accepted_posts,
    min(attempted_ts) AS first_posted_ts, max(attempted_ts) AS last_posted_ts
FROM comment_outbox JOIN post_attempts USING (draft_id)
WHERE http_status < 400
GROUP BY ticket, body HAVING accepted_posts > 1
