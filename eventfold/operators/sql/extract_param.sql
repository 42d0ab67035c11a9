SELECT event_date, event_timestamp, user_pseudo_id,
       list_filter(event_params, lambda p: p.key = 'channel')[1].value.string_value AS channel,
       list_filter(event_params, lambda p: p.key = 'campaign')[1].value.string_value AS campaign
FROM event_log
WHERE event_name = 'first_launch'
