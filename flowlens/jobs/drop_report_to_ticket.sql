-- The outbox after one run of the on-call job with its default arguments.
-- Uses: report_texts
SELECT 'ZQN-100' AS ticket, '    ' || rtrim(report, E'\n') AS body,
    json_object('body', body)::VARCHAR AS payload
FROM report_texts WHERE run = 'ticket'
