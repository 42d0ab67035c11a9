WITH inserted AS (
    FROM event_increment AS s
    WHERE NOT EXISTS (
        FROM event_log AS t
        WHERE t.user_pseudo_id = s.user_pseudo_id
          AND t.app_info.id = s.app_info.id
          AND t.platform = s.platform
          AND t.event_name = s.event_name AND t.event_timestamp = s.event_timestamp
    )
)
SELECT event_date, make_timestamp(event_timestamp) AS ts, event_timestamp, event_name,
       user_pseudo_id, platform,
       list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS group_id,
       list_filter(event_params, lambda p: p.key = 'levelNo')[1].value.int_value AS level_no,
       app_info.id, app_info.version, geo.city, device.mobile_brand_name,
       device.mobile_model_name, device.language, geo.country
FROM inserted
WHERE event_name = 'level_start'
