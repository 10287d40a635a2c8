-- Each row's time in India.
SELECT customer_id, bucket_ts,
    strftime(timezone('Asia/Kolkata', bucket_ts), '%Y-%m-%d %H:%M:%S') AS local_time
FROM flow_agg
