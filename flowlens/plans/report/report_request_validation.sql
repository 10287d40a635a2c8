-- Each report request's status and local times. DuckDB's list of zones also holds abbreviations
-- and SystemV names that are not IANA zones.
WITH zones AS (
    SELECT name FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%' AND name <> 'Factory' AND (length(name) <> 3 OR name IN (
        'CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
), checked AS (
    SELECT *, coalesce(time_zone, 'UTC') AS zone_name, CASE
        WHEN '' IN (coalesce(start_epoch, ''), coalesce(end_epoch, ''), coalesce(ticket, ''))
            THEN 'missing_argument'
        WHEN NOT regexp_full_match(start_epoch, '[0-9]{1,10}')
            OR NOT regexp_full_match(end_epoch, '[0-9]{1,10}') THEN 'bad_epoch'
        WHEN zone_name NOT IN (SELECT name FROM zones) THEN 'bad_zone'
        ELSE 'ok'
    END AS status
    FROM report_requests
)
SELECT request_id, status,
    if(status = 'ok', timezone(zone_name, to_timestamp(start_epoch::BIGINT))::VARCHAR, NULL)
        AS start_local,
    if(status = 'ok', timezone(zone_name, to_timestamp(end_epoch::BIGINT))::VARCHAR, NULL)
        AS end_local
FROM checked
