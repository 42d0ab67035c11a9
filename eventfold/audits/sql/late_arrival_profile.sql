WITH counts AS (
    SELECT app_info.id, event_date, (received_at::DATE - event_date)::INT AS lag_days,
           count(*) AS n_rows
    FROM (FROM event_log UNION ALL FROM event_increment)
    GROUP BY ALL
)
SELECT *, sum(n_rows) OVER (app_day ORDER BY lag_days) / sum(n_rows) OVER app_day AS share_arrived
FROM counts
WINDOW app_day AS (PARTITION BY id, event_date)
