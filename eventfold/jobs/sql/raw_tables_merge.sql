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
), stored AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id
    FROM (SELECT *, false AS is_new FROM event_log UNION ALL SELECT *, true FROM inserted)
    WHERE event_name IN (SELECT event_name FROM event_types WHERE has_table)
),
$parameter_cells
SELECT event_name, event_date, count(*) FILTER (NOT is_new) AS n_before,
       count(*) FILTER (is_new) AS n_inserted, count(*) AS n_after,
       count(DISTINCT user_pseudo_id) AS n_users,
       coalesce(sum(n_filled), 0)::BIGINT AS n_param_values
FROM stored
LEFT JOIN (SELECT row_id, count(value) AS n_filled FROM cells GROUP BY ALL) USING (row_id)
GROUP BY ALL
