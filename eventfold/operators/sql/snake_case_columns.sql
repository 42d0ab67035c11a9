SELECT event_date, event_timestamp, user_pseudo_id,
       list_filter(event_params, lambda p: p.key = 'levelNo')[1].value.int_value AS level_no,
       list_filter(event_params, lambda p: p.key = 'Stars')[1].value.int_value::VARCHAR AS _stars
FROM event_log
WHERE event_name = 'level_end'
