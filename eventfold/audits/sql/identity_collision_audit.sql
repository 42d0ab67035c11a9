WITH events AS (
    SELECT *, list_sort([
               to_json((p.key, p.value.string_value, p.value.int_value, p.value.double_value + 0))
               FOR p IN coalesce(event_params, [])
           ]) AS payload
    FROM (SELECT *, false AS is_new FROM event_log UNION ALL SELECT *, true FROM event_increment)
    WHERE user_pseudo_id IS NOT NULL AND app_info.id IS NOT NULL AND platform IS NOT NULL
)
SELECT user_pseudo_id, app_info.id, platform, event_name, event_timestamp,
       count(*) FILTER (NOT is_new) AS n_log, count(*) FILTER (is_new) AS n_increment,
       count(DISTINCT event_date) AS n_dates, count(DISTINCT payload) AS n_payloads
FROM events
GROUP BY ALL
HAVING count(*) > 1
