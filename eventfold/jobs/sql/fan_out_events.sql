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
), stored AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id
    FROM (FROM event_log UNION ALL FROM inserted)
    WHERE event_name IN (SELECT event_name FROM event_types WHERE has_table)
),
$parameter_cells,
table_days AS (
    SELECT event_name, event_date, count(*) AS n_rows, count(user_pseudo_id) AS n_user_rows,
           count(DISTINCT user_pseudo_id) AS n_users,
           coalesce(sum(n_filled), 0)::BIGINT AS n_param_values
    FROM stored
    LEFT JOIN (SELECT row_id, count(value) AS n_filled FROM cells GROUP BY ALL) USING (row_id)
    GROUP BY ALL
), report_days AS (
    SELECT event_name, event_date, count(user_pseudo_id) AS report_times
    FROM grown
    WHERE event_name IN (SELECT event_name FROM event_types WHERE has_report)
    GROUP BY ALL
)
FROM table_days FULL JOIN report_days USING (event_name, event_date)
