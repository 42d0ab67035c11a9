SELECT event_date, make_timestamp(event_timestamp) AS ts, event_timestamp, event_name,
       user_pseudo_id, platform,
       list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS group_id,
       list_filter(event_params, lambda p: p.key = 'session_id')[1].value.int_value AS session_id,
       list_filter(event_params, lambda p: p.key = 'adFormat')[1].value.string_value AS ad_format,
       list_filter(event_params, lambda p: p.key = 'placementId')[1].value.int_value::VARCHAR
           AS placement_id,
       list_filter(event_params, lambda p: p.key = 'adNetwork')[1].value.string_value AS ad_network,
       list_filter(event_params, lambda p: p.key = 'requestId')[1].value.int_value AS request_id,
       app_info.id, app_info.version, geo.city, device.mobile_brand_name,
       device.mobile_model_name, device.language, geo.country
FROM event_log
WHERE event_name = 'ad_tap'
