-- The status and values of every export line.
WITH cut AS (
    SELECT line_id, [nullif(field, '\N')
        FOR field IN string_split(regexp_replace(line, '\r$', ''), chr(9))] AS f
    FROM flow_exports
), checked AS (
    SELECT *, try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS moment,
        [array_to_string([
            CASE token WHEN '\t' THEN chr(9) WHEN '\n' THEN chr(10)
                WHEN '\\' THEN '\' ELSE token END
            FOR token IN regexp_extract_all(field, '\\[tn\\]?|[^\\]*')
        ], '') FOR field IN f] AS texts,
        CASE
            WHEN len(f) <> 7 THEN 'bad_shape'
            WHEN strftime(moment, '%Y-%m-%d %H:%M:%S') = f[1] AND year(moment) > 0
                AND regexp_full_match(f[2], '-?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
                AND regexp_full_match(f[3], '-?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL
                AND (f[4] IS NULL OR f[4] IN ('true', 'false')) THEN 'ok'
            ELSE 'bad_value'
        END AS status
    FROM cut
), good AS (
    SELECT line_id, moment::TIMESTAMPTZ AS bucket_ts, f[2]::BIGINT AS customer_id,
        f[3]::BIGINT AS flows, f[4]::BOOLEAN AS error,
        texts[5] AS drop_reason, texts[6] AS modules, texts[7] AS region_code
    FROM checked WHERE status = 'ok'
)
SELECT line_id, status, good.* EXCLUDE (line_id) FROM checked LEFT JOIN good USING (line_id)
