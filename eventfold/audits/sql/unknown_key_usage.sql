WITH held AS (
    SELECT event_name, event_date, user_pseudo_id,
           unnest(list_distinct([p.key FOR p IN event_params])) AS param_key
    FROM (FROM event_log UNION ALL FROM event_increment)
)
SELECT param_key, count(*) AS n_events, count(DISTINCT event_name) AS n_event_types,
       count(DISTINCT user_pseudo_id) AS n_users,
       min(event_date) AS first_date, max(event_date) AS last_date,
       (param_key IN (SELECT param_key FROM param_catalog)) IS TRUE AS in_catalog
FROM held
WHERE param_key NOT IN (SELECT param_key FROM key_rules WHERE is_allowed OR is_ignored)
GROUP BY param_key
