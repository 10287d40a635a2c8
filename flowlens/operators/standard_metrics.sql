-- The seven standard metrics, with the phrase that each looks for in a category.
SELECT * FROM (VALUES
    (1, 'Customer Configuration Issues', 'Customer Configuration Not Complete'),
    (2, 'ETP Issues - Known issues', 'ETP Issues'),
    (3, 'ETP Issues - Unknown issues', NULL),
    (4, 'ETP Potential MITM Issues', NULL),
    (5, 'Client/Application Issues', 'Client/Application Issues'),
    (6, 'Origin Issues', 'Origin Issues'),
    (7, 'Policy Issues', 'Valid Policy Drops')
) AS metrics(metric_order, metric, phrase)
