usable AS (
    FROM param_catalog
    WHERE event_name IS NOT NULL AND param_key IS NOT NULL
      AND value_type IN ('string_value', 'int_value', 'double_value')
)
