-- The flow rows of the example customer list, in which -1 is the id of unattributed traffic.
SELECT * FROM flow_agg WHERE customer_id IN (4217, -1)
