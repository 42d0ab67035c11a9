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
), counted AS (
    SELECT *, true AS in_table, true AS in_report FROM event_log
    UNION ALL SELECT *, true, false FROM inserted
    UNION ALL SELECT *, false, true FROM event_increment
)
SELECT event_name, event_date, count(*) FILTER (in_table) AS raw_rows,
       count(user_pseudo_id) FILTER (in_table) AS raw_user_rows,
       count(user_pseudo_id) FILTER (in_report) AS report_times,
       report_times - raw_user_rows AS surplus
FROM counted JOIN event_types USING (event_name)
WHERE has_table AND has_report
GROUP BY event_name, event_date
