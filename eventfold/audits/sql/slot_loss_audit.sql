WITH $usable_lines,
read_from AS (
    SELECT event_name, param_key, arg_max(value_type, line_no) AS value_type
    FROM usable JOIN key_rules USING (param_key)
    WHERE is_allowed
    GROUP BY ALL
), held AS (
    SELECT event_name, param_key, value_type,
           list_filter(event_params, lambda p: p.key = param_key)[1] AS entry,
           coalesce((entry).value.string_value, (entry).value.int_value::VARCHAR,
                    (entry).value.double_value::VARCHAR) IS NOT NULL AS is_sent,
           CASE value_type
               WHEN 'string_value' THEN (entry).value.string_value IS NOT NULL
               WHEN 'int_value' THEN (entry).value.int_value IS NOT NULL
               ELSE (entry).value.double_value IS NOT NULL
           END AS is_read
    FROM read_from LEFT JOIN event_log USING (event_name)
)
SELECT event_name, param_key, value_type, count(entry) AS n_events,
       count(entry) FILTER (is_read) AS n_read,
       count(entry) FILTER (is_sent AND NOT is_read) AS n_lost,
       count(entry) FILTER (NOT is_sent) AS n_empty
FROM held
GROUP BY ALL
