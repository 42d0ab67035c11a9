WITH $usable_lines,
entries AS (
    SELECT * EXCLUDE (entry), entry.key AS param_key, entry.value.string_value,
           entry.value.int_value, entry.value.double_value
    FROM (SELECT * EXCLUDE (event_params), unnest(event_params) AS entry FROM event_log)
    WHERE entry.key IS NOT NULL
), slots AS (
    SELECT *, 'string_value' AS value_type, 3 AS slot_no FROM entries WHERE string_value IS NOT NULL
    UNION ALL SELECT *, 'int_value', 2 FROM entries WHERE int_value IS NOT NULL
    UNION ALL SELECT *, 'double_value', 1 FROM entries WHERE double_value IS NOT NULL
)
SELECT event_name, param_key, value_type,
       coalesce(listed.n, 0) AS n_lines, coalesce(logged.n, 0) AS n_entries,
       CASE WHEN n_lines = 0 THEN 'missing' WHEN n_entries = 0 THEN 'stale' ELSE 'listed' END
           AS status
FROM (SELECT event_name, param_key, value_type, count(*) AS n FROM usable GROUP BY ALL) AS listed
FULL JOIN (SELECT event_name, param_key, value_type, count(*) AS n FROM slots GROUP BY ALL)
    AS logged USING (event_name, param_key, value_type)
