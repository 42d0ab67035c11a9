SELECT event_name, event_date, app_info.id, platform, count(user_pseudo_id) AS event_times,
       count(DISTINCT user_pseudo_id) AS users
FROM event_log
GROUP BY ALL
