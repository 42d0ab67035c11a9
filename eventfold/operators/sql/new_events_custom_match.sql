SELECT event_name, event_date, event_timestamp, user_pseudo_id, app_info.id, platform
FROM event_increment AS s
WHERE NOT EXISTS (
    FROM event_log AS t
    WHERE t.user_pseudo_id IS NOT DISTINCT FROM s.user_pseudo_id
      AND t.app_info.id IS NOT DISTINCT FROM s.app_info.id
      AND t.platform IS NOT DISTINCT FROM s.platform
      AND t.event_date = s.event_date
)
