SELECT event_name, event_date, event_timestamp, user_pseudo_id, app_info.id, platform
FROM event_log
WHERE event_name NOT IN (SELECT event_name FROM event_rules WHERE raw_excluded)
