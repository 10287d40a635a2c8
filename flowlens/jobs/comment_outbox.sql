-- The comment for every draft that has a ticket and content.
SELECT draft_id, ticket, '    ' || rtrim(content, E'\n') AS body,
    json_object('body', body)::VARCHAR AS payload
FROM comment_drafts WHERE ticket <> '' AND content IS NOT NULL
