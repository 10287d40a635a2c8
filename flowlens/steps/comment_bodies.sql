-- Each note as comment text.
SELECT draft_id, '    ' || rtrim(content, E'\n') AS body FROM comment_drafts
