SELECT event_date, make_timestamp(event_timestamp) AS ts, event_timestamp, event_name,
       user_pseudo_id, platform,
       list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS group_id,
       list_filter(event_params, lambda p: p.key = 'session_id')[1].value.int_value AS session_id,
       list_filter(event_params, lambda p: p.key = 'itemId')[1].value.int_value AS item_id,
       list_filter(event_params, lambda p: p.key = 'revenueCents')[1].value.int_value::VARCHAR
           AS revenue_cents,
       list_filter(event_params, lambda p: p.key = 'orderRef')[1].value.string_value AS order_ref,
       app_info.id, app_info.version, geo.city, device.mobile_brand_name,
       device.mobile_model_name, device.language, geo.country
FROM event_log
WHERE event_name = 'purchase'
