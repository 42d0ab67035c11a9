-- From the events in `stored`, which have a `row_id`: each parameter column's value as text.
raw_cells AS (
    SELECT row_id, event_name, column_no, column_name, value_type, cast_type,
           list_filter(event_params, lambda p: p.key = param_key)[1].value AS entry,
           CASE value_type
               WHEN 'string_value' THEN (entry).string_value
               WHEN 'int_value' THEN (entry).int_value::VARCHAR
               ELSE (entry).double_value::VARCHAR
           END AS raw
    FROM stored JOIN param_columns USING (event_name)
), cells AS (
    SELECT row_id, event_name, column_no, column_name,
           CASE
               WHEN cast_type = 'BIGINT' AND value_type = 'double_value'
                   THEN trunc(raw::DOUBLE)::BIGINT::VARCHAR
               WHEN cast_type = 'BIGINT' THEN raw::BIGINT::VARCHAR
               WHEN cast_type = 'BOOLEAN' THEN (raw::BIGINT <> 0)::VARCHAR
               WHEN cast_type = 'DECIMAL(12,1)' THEN raw::DECIMAL(12, 1)::VARCHAR
               ELSE raw
           END AS value
    FROM raw_cells
)
