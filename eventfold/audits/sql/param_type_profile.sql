WITH entries AS (
    SELECT * EXCLUDE (entry), entry.key AS param_key, entry.value.string_value,
           entry.value.int_value, entry.value.double_value
    FROM (SELECT * EXCLUDE (event_params), unnest(event_params) AS entry FROM event_log)
    WHERE entry.key IS NOT NULL
)
SELECT event_name, param_key, count(*) AS n_entries, count(string_value) AS n_string,
       count(int_value) AS n_int, count(double_value) AS n_double,
       count(*) FILTER (string_value IS NULL AND int_value IS NULL AND double_value IS NULL)
           AS n_empty,
       max(length(string_value))::INT AS max_length,
       CASE
           WHEN n_empty = n_entries THEN NULL
           WHEN bool_and(regexp_full_match(string_value, '-?[0-9]{1,18}')) IS NOT FALSE
               AND n_double = 0 THEN 'BIGINT'
           WHEN bool_and(regexp_full_match(string_value, '-?[0-9]+(\.[0-9]+)?')) IS NOT FALSE
               THEN 'DOUBLE'
           WHEN n_int + n_double = 0 AND bool_and(lower(string_value) IN ('true', 'false'))
               THEN 'BOOLEAN'
           ELSE 'STRING'
       END AS suggested_type
FROM entries
GROUP BY event_name, param_key
