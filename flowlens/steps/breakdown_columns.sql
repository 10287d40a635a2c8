-- The columns that a pooled breakdown reads, renamed for hand-over and labelled.
SELECT 'flow_agg' AS label, flows AS connections, error AS failed, modules,
    drop_reason AS reason, region_code AS region
FROM flow_agg
