-- From the catalog lines in `usable`: each event type's rules and its parameter columns.
event_types AS (
    SELECT event_name, raw_excluded IS NOT TRUE AS has_table, has_report IS TRUE AS has_report,
           dropped_keys, report_measures
    FROM (SELECT DISTINCT event_name FROM usable) LEFT JOIN event_rules USING (event_name)
), chosen AS (
    SELECT event_name, param_key, pin_slot AS value_type, cast_type, (0, -list_rank) AS place
    FROM event_types, key_rules
    WHERE pin_slot IS NOT NULL
    UNION ALL
    SELECT event_name, param_key, value_type, cast_type, (1, list_rank)
    FROM (
        SELECT event_name, param_key, arg_max(value_type, line_no) AS value_type
        FROM usable
        GROUP BY ALL
    ) JOIN key_rules USING (param_key)
    WHERE is_allowed AND pin_slot IS DISTINCT FROM value_type
), spelled AS (
    SELECT *, array_to_string(
        [if(c BETWEEN 'A' AND 'Z', '_' || lower(c), c) FOR c IN string_split(param_key, '')], ''
    ) AS name
    FROM chosen
), param_columns AS (
    SELECT event_name,
           (row_number() OVER (PARTITION BY event_name ORDER BY place))::INT AS column_no,
           if(count(*) OVER spelling = 1, name,
              name || '_' || (row_number() OVER (spelling ORDER BY place) - 1)) AS column_name,
           param_key, value_type, cast_type
    FROM spelled
    WINDOW spelling AS (PARTITION BY event_name, name)
)
