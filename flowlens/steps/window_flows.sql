-- The flow rows of the default window.
SELECT * FROM flow_agg WHERE bucket_ts BETWEEN to_timestamp(1704153600) AND to_timestamp(1706400000)
