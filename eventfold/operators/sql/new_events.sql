SELECT event_name, event_date, event_timestamp, user_pseudo_id, app_info.id, platform
FROM event_increment AS s
WHERE NOT EXISTS (
    FROM event_log AS t
    WHERE t.user_pseudo_id = s.user_pseudo_id
      AND t.app_info.id = s.app_info.id
      AND t.platform = s.platform
      AND t.event_name = s.event_name AND t.event_timestamp = s.event_timestamp
)
