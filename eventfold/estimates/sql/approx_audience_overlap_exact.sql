WITH audiences AS (
    SELECT app_info.id, event_name, list(DISTINCT user_pseudo_id) AS users
    FROM event_log
    WHERE user_pseudo_id IS NOT NULL
    GROUP BY ALL
)
SELECT a.id, a.event_name AS event_a, b.event_name AS event_b,
       list_unique(a.users || b.users) AS n_either, len(list_intersect(a.users, b.users)) AS n_both
FROM audiences AS a
JOIN audiences AS b ON a.id IS NOT DISTINCT FROM b.id AND a.event_name < b.event_name
