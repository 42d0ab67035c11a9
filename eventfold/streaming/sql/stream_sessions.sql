WITH events AS (
    SELECT *, app_info.id
    FROM event_log
    WHERE user_pseudo_id IS NOT NULL
), gaps AS (
    SELECT *, (event_timestamp - lag(event_timestamp) OVER in_order <= 1800000000) IS NOT TRUE
        AS opens
    FROM events
    WINDOW in_order AS (PARTITION BY user_pseudo_id, id, platform ORDER BY event_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER in_order AS session_no
    FROM gaps
    WINDOW in_order AS (PARTITION BY user_pseudo_id, id, platform ORDER BY event_timestamp)
)
SELECT user_pseudo_id, id, platform, min(event_timestamp) AS start_timestamp,
       max(event_timestamp) AS end_timestamp, count(*) AS n_events,
       count(*) FILTER (event_name = 'ad_view') AS n_ad_views
FROM numbered
GROUP BY user_pseudo_id, id, platform, session_no
