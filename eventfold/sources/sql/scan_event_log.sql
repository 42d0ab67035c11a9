SELECT user_pseudo_id, app_info.id, platform, event_name, event_timestamp, event_date, received_at,
       len(event_params)::INT AS n_params
FROM event_log
