SELECT event_date, count(*) AS n_rows,
       count(DISTINCT (user_pseudo_id, app_info.id, platform, geo.country)) AS n_cluster_keys,
       min(user_pseudo_id) AS first_user, max(user_pseudo_id) AS last_user
FROM event_log
WHERE event_name = 'store_open'
GROUP BY ALL
