WITH events AS (
    SELECT *, app_info.id,
           date_trunc('week', event_date)::DATE AS week_start
    FROM event_log
    WHERE user_pseudo_id IS NOT NULL
)
SELECT CASE grouping(event_name, week_start)
           WHEN 0 THEN 'event_week' WHEN 2 THEN 'app_week' ELSE 'app'
       END AS grain,
       id, event_name, week_start, count(DISTINCT event_date) AS n_days,
       count(DISTINCT user_pseudo_id) AS users
FROM events
GROUP BY GROUPING SETS ((id, event_name, week_start), (id, week_start), (id))
