SELECT event_date, event_timestamp, user_pseudo_id,
       list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value::VARCHAR
           AS group_id,
       list_filter(event_params, lambda p: p.key = 'screen')[1].value.string_value AS screen,
       list_filter(event_params, lambda p: p.key = 'dwellMs')[1].value.string_value AS dwell_ms,
       coalesce(len(list_filter(event_params, lambda p: p.key = 'group_id')) > 1
                OR len(list_filter(event_params, lambda p: p.key = 'screen')) > 1
                OR len(list_filter(event_params, lambda p: p.key = 'dwellMs')) > 1,
                false) AS had_repeat
FROM event_log
WHERE event_name = 'screen_open'
