WITH $usable_lines,
$parameter_columns,
stored AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id
    FROM event_log
    WHERE event_name IN (SELECT event_name FROM event_types WHERE has_table)
),
$parameter_cells
SELECT event_name, column_no, column_name, param_key, value_type,
       count(row_id) AS n_rows, count(value) AS n_filled, count(DISTINCT value) AS n_distinct
FROM param_columns
JOIN event_types USING (event_name)
LEFT JOIN cells USING (event_name, column_no, column_name)
WHERE has_table
GROUP BY ALL
