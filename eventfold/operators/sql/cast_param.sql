SELECT event_date, event_timestamp, user_pseudo_id,
       list_filter(event_params, lambda p: p.key = 'errorCode')[1].value.int_value::VARCHAR
           AS error_code,
       list_filter(event_params, lambda p: p.key = 'session_id')[1].value.int_value AS session_id,
       list_filter(event_params, lambda p: p.key = 'isFatal')[1].value.int_value <> 0 AS is_fatal
FROM event_log
WHERE event_name = 'app_error'
