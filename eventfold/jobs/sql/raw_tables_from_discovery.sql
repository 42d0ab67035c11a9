WITH grown AS (FROM event_log UNION ALL FROM event_increment),
entries AS (
    SELECT * EXCLUDE (entry), entry.key AS param_key, entry.value.string_value,
           entry.value.int_value, entry.value.double_value
    FROM (SELECT * EXCLUDE (event_params), unnest(event_params) AS entry FROM grown)
    WHERE entry.key IS NOT NULL
), slots AS (
    SELECT *, 'string_value' AS value_type, 3 AS slot_no FROM entries WHERE string_value IS NOT NULL
    UNION ALL SELECT *, 'int_value', 2 FROM entries WHERE int_value IS NOT NULL
    UNION ALL SELECT *, 'double_value', 1 FROM entries WHERE double_value IS NOT NULL
), usable AS (
    SELECT DISTINCT event_name, param_key, value_type, slot_no AS line_no FROM slots
),
$parameter_columns,
stored AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id
    FROM grown
    WHERE event_name IN (SELECT event_name FROM event_types WHERE has_table)
),
$parameter_cells
SELECT event_name, column_no, column_name, param_key, value_type,
       count(row_id) AS n_rows, count(value) AS n_filled
FROM param_columns
JOIN event_types USING (event_name)
LEFT JOIN cells USING (event_name, column_no, column_name)
WHERE has_table
GROUP BY ALL
