WITH $usable_lines,
$parameter_columns,
stored AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id
    FROM event_log
    WHERE event_name IN (SELECT event_name FROM event_types WHERE has_report)
),
$parameter_cells,
events AS (
    SELECT row_id, event_name, event_date, event_timestamp, user_pseudo_id, id, platform,
           arg_min(country, (event_timestamp, country)) OVER user_day AS country
    FROM (SELECT *, app_info.id, geo.country FROM stored)
    WINDOW user_day AS (PARTITION BY event_name, user_pseudo_id, id, platform, event_date)
), filled_cells AS (
    SELECT row_id, event_name, column_name,
           starts_with(column_name, 'country') OR starts_with(column_name, 'group_id') AS is_filled,
           if(is_filled,
              arg_min(value, (event_timestamp, if(cast_type = 'BIGINT', value, '0')::BIGINT, value))
                  OVER user_day,
              value) AS value
    FROM cells
    JOIN events USING (row_id, event_name)
    JOIN param_columns USING (event_name, column_name)
    WINDOW user_day AS (
        PARTITION BY event_name, column_name, user_pseudo_id, id, platform, event_date
    )
), dropped AS (
    SELECT event_name, lower(regexp_replace(param_key, '([A-Z])', '_\1', 'g')) AS column_name
    FROM (
        SELECT event_name, unnest(dropped_keys) AS param_key FROM event_types
        UNION SELECT event_name, param_key FROM event_types, key_rules WHERE report_dropped
    )
), dimensions AS (
    SELECT row_id, string_agg(column_name || '=' || value, ';' ORDER BY column_name) AS dims
    FROM filled_cells
    WHERE is_filled
       OR (event_name, column_name) NOT IN (SELECT (event_name, column_name) FROM dropped)
    GROUP BY ALL
), measures AS (
    SELECT event_name, m.source_column AS column_name,
           coalesce(m.output_name, m.source_column) AS measure,
           coalesce(m.agg_func, 'sum') AS func, m.is_distinct IS TRUE AS is_distinct
    FROM (SELECT event_name, unnest(report_measures) AS m FROM event_types)
    UNION ALL
    SELECT event_name, 'user_pseudo_id', event_name || '_times', 'count', false FROM event_types
), inputs AS (
    SELECT DISTINCT event_name, event_date, id, platform, country, coalesce(dims, '') AS dims,
           measure, func, value, if(is_distinct, NULL, row_id) AS row_id
    FROM (
        SELECT row_id, column_name, value FROM filled_cells
        UNION ALL SELECT row_id, 'user_pseudo_id', user_pseudo_id FROM events
    )
    JOIN events USING (row_id)
    JOIN measures USING (event_name, column_name)
    LEFT JOIN dimensions USING (row_id)
)
SELECT event_name, event_date, id, platform, country, dims, measure,
       CASE func
           WHEN 'count' THEN count(value)
           WHEN 'sum' THEN sum(try_cast(value AS DOUBLE))
           WHEN 'avg' THEN avg(try_cast(value AS DOUBLE))
           WHEN 'min' THEN min(try_cast(value AS DOUBLE))
           WHEN 'max' THEN max(try_cast(value AS DOUBLE))
       END AS amount
FROM inputs
GROUP BY event_name, event_date, id, platform, country, dims, measure, func
