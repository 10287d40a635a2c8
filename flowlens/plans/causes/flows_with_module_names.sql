-- Flow rows with their module list as distinct, trimmed, lower-case names.
SELECT *, list_distinct([
    trim(name, ' ') FOR name IN string_split(lower(coalesce(modules, '')), ',')
    IF trim(name, ' ') <> '']) AS names
FROM flow_agg
