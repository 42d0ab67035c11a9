WITH entries AS (
    SELECT * EXCLUDE (entry), entry.key AS param_key, entry.value.string_value,
           entry.value.int_value, entry.value.double_value
    FROM (SELECT * EXCLUDE (event_params), unnest(event_params) AS entry FROM event_log)
    WHERE entry.key IS NOT NULL
)
SELECT event_name, param_key, count(*) AS n_entries,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM entries
WHERE param_key NOT IN (SELECT param_key FROM key_rules WHERE is_allowed OR is_ignored)
GROUP BY ALL
