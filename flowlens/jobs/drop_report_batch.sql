-- The report of every valid request.
-- Uses: report_texts
SELECT request_id, ticket, report
FROM report_requests JOIN report_texts ON run = request_id::VARCHAR
