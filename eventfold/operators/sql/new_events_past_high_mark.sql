SELECT event_name, event_date, event_timestamp, user_pseudo_id, app_info.id, platform
FROM event_increment AS s
WHERE NOT EXISTS (
    FROM event_log AS t
    WHERE t.event_name = s.event_name
      AND t.event_date >= s.event_date AND t.event_timestamp >= s.event_timestamp
)
