WITH listed AS (
    FROM param_catalog
    WHERE event_name IS NOT NULL AND param_key IS NOT NULL
      AND value_type IN ('string_value', 'int_value', 'double_value')
), entries AS (
    SELECT * EXCLUDE (entry), entry.key AS param_key, entry.value.string_value,
           entry.value.int_value, entry.value.double_value
    FROM (SELECT * EXCLUDE (event_params), unnest(event_params) AS entry FROM event_increment)
    WHERE entry.key IS NOT NULL
), slots AS (
    SELECT *, 'string_value' AS value_type, 3 AS slot_no FROM entries WHERE string_value IS NOT NULL
    UNION ALL SELECT *, 'int_value', 2 FROM entries WHERE int_value IS NOT NULL
    UNION ALL SELECT *, 'double_value', 1 FROM entries WHERE double_value IS NOT NULL
), old_columns AS (
    WITH usable AS (FROM listed),
    $parameter_columns
    FROM param_columns JOIN event_types USING (event_name) WHERE has_table
), new_columns AS (
    WITH usable AS (
        SELECT event_name, param_key, value_type, line_no FROM listed
        UNION
        SELECT event_name, param_key, value_type, (SELECT max(line_no) FROM listed) + slot_no
        FROM slots ANTI JOIN listed USING (event_name, param_key, value_type)
    ),
    $parameter_columns
    FROM param_columns JOIN event_types USING (event_name) WHERE has_table
)
SELECT event_name, param_key, value_type,
       old_columns.column_name AS old_name, new_columns.column_name AS new_name
FROM old_columns FULL JOIN new_columns USING (event_name, param_key, value_type)
WHERE old_name IS DISTINCT FROM new_name
