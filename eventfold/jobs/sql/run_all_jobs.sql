WITH $usable_lines,
$parameter_columns,
grown AS (FROM event_log UNION ALL FROM event_increment),
inserted AS (
    FROM grown AS s
    WHERE NOT EXISTS (
        FROM event_log AS t
        WHERE t.user_pseudo_id = s.user_pseudo_id
          AND t.app_info.id = s.app_info.id
          AND t.platform = s.platform
          AND t.event_name = s.event_name AND t.event_timestamp = s.event_timestamp
    )
)
SELECT 'raw' AS kind, event_name AS name, count(*) FILTER (is_old) AS created_events,
       count(is_old) AS final_events, count(DISTINCT event_date) AS n_days
FROM event_types
LEFT JOIN (SELECT *, true AS is_old FROM event_log UNION ALL SELECT *, false FROM inserted)
    USING (event_name)
WHERE has_table
GROUP BY event_name
UNION ALL
SELECT 'report', event_name, count(user_pseudo_id) FILTER (is_old), count(user_pseudo_id),
       count(DISTINCT event_date)
FROM event_types
LEFT JOIN (SELECT *, true AS is_old FROM event_log UNION ALL SELECT *, false FROM event_increment)
    USING (event_name)
WHERE has_report
GROUP BY event_name
UNION ALL
SELECT DISTINCT 'unknown_key', param_key, NULL, NULL, NULL
FROM param_catalog
WHERE param_key NOT IN (SELECT param_key FROM key_rules WHERE is_allowed OR is_ignored)
