WITH $usable_lines,
$parameter_columns,
stored AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id
    FROM event_log
    WHERE event_name IN (SELECT event_name FROM event_types WHERE has_table)
),
$parameter_cells
SELECT event_name, event_date, count(*) AS n_rows,
       count(DISTINCT user_pseudo_id) AS n_users,
       coalesce(sum(n_filled), 0)::BIGINT AS n_param_values
FROM stored
LEFT JOIN (SELECT row_id, count(value) AS n_filled FROM cells GROUP BY ALL) USING (row_id)
GROUP BY ALL
