-- Which rows' category and modules hold the default phrases.
SELECT bucket_ts, customer_id, flows,
    category, (category ILIKE '%Origin Issues%') IS TRUE AS category_matches,
    modules, (modules ILIKE '%tlsd%') IS TRUE AS modules_match
FROM flow_agg LEFT JOIN drop_reasons USING (drop_reason)
