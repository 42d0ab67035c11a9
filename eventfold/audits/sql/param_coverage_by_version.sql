WITH events AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, app_info.id, app_info.version, event_name, event_params
    FROM event_log
), entries AS (
    SELECT * EXCLUDE (entry), entry.key AS param_key, entry.value.string_value,
           entry.value.int_value, entry.value.double_value
    FROM (SELECT * EXCLUDE (event_params), unnest(event_params) AS entry FROM events)
    WHERE entry.key IS NOT NULL
), sent AS (
    SELECT DISTINCT row_id, event_name, param_key
    FROM entries JOIN key_rules USING (param_key)
    WHERE is_allowed
      AND (string_value IS NOT NULL OR int_value IS NOT NULL OR double_value IS NOT NULL)
)
SELECT id, version, event_name, param_key, count(*) AS n_events, count(sent.row_id) AS n_sent,
       n_sent / n_events AS coverage
FROM events
JOIN (SELECT DISTINCT event_name, param_key FROM sent) USING (event_name)
LEFT JOIN sent USING (row_id, event_name, param_key)
GROUP BY id, version, event_name, param_key
