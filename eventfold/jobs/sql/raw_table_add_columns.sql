WITH grown AS (FROM event_log UNION ALL FROM event_increment)
SELECT event_date, make_timestamp(event_timestamp) AS ts, event_timestamp, event_name,
       user_pseudo_id, platform,
       list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS group_id,
       list_filter(event_params, lambda p: p.key = 'itemId')[1].value.int_value AS item_id_0,
       list_filter(event_params, lambda p: p.key = 'item_id')[1].value.int_value::VARCHAR
           AS item_id_1,
       list_filter(event_params, lambda p: p.key = 'couponCode')[1].value.string_value
           AS coupon_code,
       app_info.id, app_info.version, geo.city, device.mobile_brand_name,
       device.mobile_model_name, device.language, geo.country
FROM grown
WHERE event_name = 'purchase'
