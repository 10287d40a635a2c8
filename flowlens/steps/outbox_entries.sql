-- The ticket and payload of every postable note.
-- Uses: comment_outbox
SELECT ticket, payload FROM comment_outbox
