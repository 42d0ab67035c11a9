WITH $usable_lines,
$parameter_columns,
inserted AS (
    FROM event_increment AS s
    WHERE NOT EXISTS (
        FROM event_log AS t
        WHERE t.user_pseudo_id = s.user_pseudo_id
          AND t.app_info.id = s.app_info.id
          AND t.platform = s.platform
          AND t.event_name = s.event_name AND t.event_timestamp = s.event_timestamp
    )
), merged AS (FROM event_log UNION ALL FROM inserted)
SELECT event_name, count(event_timestamp) AS n_rows,
       count(event_timestamp)
           FILTER (user_pseudo_id IS NULL OR app_info.id IS NULL OR platform IS NULL)
               AS n_null_identity,
       count(DISTINCT (user_pseudo_id, app_info.id, platform, event_timestamp))
           FILTER (event_timestamp IS NOT NULL) AS n_identities
FROM event_types LEFT JOIN merged USING (event_name)
WHERE has_table
GROUP BY ALL
