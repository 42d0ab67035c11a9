SELECT event_date, make_timestamp(event_timestamp) AS ts,
       hour(make_timestamp(event_timestamp))::INT AS event_hour, event_timestamp, event_name,
       user_pseudo_id, platform,
       app_info.id, app_info.version, geo.city, device.mobile_brand_name,
       device.mobile_model_name, device.language, geo.country
FROM event_log
WHERE event_name = 'promo_open'
