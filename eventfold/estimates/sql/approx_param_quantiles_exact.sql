WITH entries AS (
    SELECT * EXCLUDE (entry), entry.key AS param_key, entry.value.string_value,
           entry.value.int_value, entry.value.double_value
    FROM (SELECT * EXCLUDE (event_params), unnest(event_params) AS entry FROM event_log)
    WHERE entry.key IS NOT NULL
), numbers AS (
    SELECT *, coalesce(int_value::DOUBLE, if(isfinite(double_value), double_value, NULL)) AS number
    FROM entries
)
SELECT event_name, param_key, list(number ORDER BY number) AS numbers
FROM numbers
WHERE number IS NOT NULL
GROUP BY ALL
