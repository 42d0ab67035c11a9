WITH events AS (
    SELECT *, [p.key FOR p IN event_params IF p.key IS NOT NULL] AS keys,
           make_timestamp(event_timestamp) AS ts
    FROM event_log
)
SELECT event_name, event_date, count(*) AS n_rows,
       count(*) FILTER (user_pseudo_id IS NULL OR app_info.id IS NULL OR platform IS NULL)
           AS n_null_identity,
       count(*) FILTER (event_params IS NULL OR len(event_params) = 0) AS n_no_params,
       count(*) FILTER (len(keys) < len(event_params)) AS n_null_key,
       count(*) FILTER (list_unique(keys) < len(keys)) AS n_repeated_key,
       count(*) FILTER (ts > received_at) AS n_future,
       count(*) FILTER (abs(ts::DATE - event_date) > 1) AS n_off_date
FROM events
GROUP BY ALL
