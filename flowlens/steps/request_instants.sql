-- The instants of each report request's epochs.
SELECT request_id,
    to_timestamp(try_cast(regexp_extract(start_epoch, '^[0-9]{1,10}$') AS BIGINT)) AS start_ts,
    to_timestamp(try_cast(regexp_extract(end_epoch, '^[0-9]{1,10}$') AS BIGINT)) AS end_ts
FROM report_requests
