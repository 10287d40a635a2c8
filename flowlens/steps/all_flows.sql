-- Every flow row.
SELECT * FROM flow_agg
