-- Each note with content as JSON.
-- Uses: comment_bodies
SELECT draft_id, json_object('body', body)::VARCHAR AS payload
FROM comment_bodies WHERE body IS NOT NULL
