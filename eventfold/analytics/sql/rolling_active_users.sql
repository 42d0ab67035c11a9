WITH calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS day
    FROM event_log
), ages AS (
    SELECT DISTINCT app_info.id, user_pseudo_id, day, day - event_date AS age
    FROM event_log, calendar
)
SELECT id, day AS event_date,
       count(DISTINCT user_pseudo_id) FILTER (age = 0) AS users_1d,
       count(DISTINCT user_pseudo_id) FILTER (age BETWEEN 0 AND 6) AS users_7d,
       count(DISTINCT user_pseudo_id) FILTER (age BETWEEN 0 AND 27) AS users_28d,
       users_1d / nullif(users_28d, 0) AS stickiness
FROM ages
GROUP BY id, day
