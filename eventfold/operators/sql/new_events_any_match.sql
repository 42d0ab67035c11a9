WITH delivered AS (
    SELECT event_date, event_timestamp, user_pseudo_id, app_info.id, platform,
           list_filter(event_params, lambda p: p.key = 'orderRef')[1].value.string_value
               AS order_ref
    FROM event_increment
    WHERE event_name = 'purchase'
), stored AS (
    SELECT event_timestamp,
           list_filter(event_params, lambda p: p.key = 'orderRef')[1].value.string_value
               AS order_ref
    FROM event_log
    WHERE event_name = 'purchase'
)
FROM delivered AS s
WHERE NOT EXISTS (
    FROM stored AS t WHERE t.order_ref = s.order_ref OR t.event_timestamp = s.event_timestamp
)
