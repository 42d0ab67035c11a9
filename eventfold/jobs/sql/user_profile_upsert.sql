SELECT user_pseudo_id, app_info.id, count(*) AS n_events,
       min(event_timestamp) AS first_timestamp, max(event_timestamp) AS last_timestamp,
       first(geo.country ORDER BY event_timestamp DESC, geo.country)
           FILTER (geo.country IS NOT NULL) AS country,
       first(app_info.version ORDER BY event_timestamp DESC, app_info.version)
           FILTER (app_info.version IS NOT NULL) AS version,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM (SELECT *, false AS is_new FROM event_log UNION ALL SELECT *, true FROM event_increment)
WHERE user_pseudo_id IS NOT NULL
GROUP BY ALL
