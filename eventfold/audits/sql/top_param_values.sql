WITH entries AS (
    SELECT * EXCLUDE (entry), entry.key AS param_key, entry.value.string_value,
           entry.value.int_value, entry.value.double_value
    FROM (SELECT * EXCLUDE (event_params), unnest(event_params) AS entry FROM event_log)
    WHERE entry.key IS NOT NULL
), counts AS (
    SELECT event_name, param_key, coalesce(string_value, int_value::VARCHAR) AS param_value,
           count(*) AS n_entries
    FROM entries
    WHERE param_value IS NOT NULL
    GROUP BY ALL
)
SELECT event_name, param_key,
       (row_number() OVER (param ORDER BY n_entries DESC, param_value))::INT AS value_rank,
       param_value, n_entries, n_entries / sum(n_entries) OVER param AS share
FROM counts
WINDOW param AS (PARTITION BY event_name, param_key)
QUALIFY value_rank <= 10
