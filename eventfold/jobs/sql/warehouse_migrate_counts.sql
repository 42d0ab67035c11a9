WITH
$next_version,
$usable_lines,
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
), stored AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id
    FROM (FROM event_log UNION ALL FROM inserted)
    WHERE event_name IN (SELECT event_name FROM event_types WHERE has_table)
),
$parameter_cells
SELECT event_name, column_name, count(row_id) AS n_rows, count(value) AS n_filled
FROM param_columns
JOIN event_types USING (event_name)
LEFT JOIN cells USING (event_name, column_no, column_name)
WHERE has_table
GROUP BY ALL
