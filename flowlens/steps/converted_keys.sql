-- Each row's keys in their other form.
SELECT floor(epoch(bucket_ts))::BIGINT AS bucket_epoch, customer_id::VARCHAR AS customer_text,
    region_code,
    if(regexp_full_match(region_code, '-?[0-9]+'), try_cast(region_code AS BIGINT), NULL)
        AS region_number
FROM flow_agg
