-- The report of the default window.
-- Uses: report_texts
SELECT report FROM report_texts WHERE run = 'default'
