-- The valid support requests with their distinct customer ids; null ids mean everyone.
WITH split AS (
    SELECT *, string_split(nullif(customer_ids, '-1'), ',') AS entries FROM breakdown_requests
    WHERE start_epoch IS NOT NULL AND end_epoch IS NOT NULL
), parsed AS (
    SELECT *, [if(regexp_full_match(entry, ' *-?[0-9]+ *'), try_cast(entry AS BIGINT), NULL)
        FOR entry IN entries] AS listed
    FROM split
)
SELECT request_id, start_epoch, end_epoch, list_distinct(listed) AS ids
FROM parsed WHERE listed IS NULL OR list_count(listed) = len(listed)
