SELECT event_date, event_timestamp, user_pseudo_id,
       list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS group_id,
       list_filter(event_params, lambda p: p.key = 'session_id')[1].value.int_value AS session_id
FROM event_log
WHERE event_name = 'session_begin'
