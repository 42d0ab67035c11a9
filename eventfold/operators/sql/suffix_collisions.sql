SELECT event_date, event_timestamp, user_pseudo_id,
       list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS group_id_0,
       list_filter(event_params, lambda p: p.key = 'groupId')[1].value.string_value AS group_id_1,
       list_filter(event_params, lambda p: p.key = 'entryPoint')[1].value.string_value
           AS entry_point,
       list_filter(event_params, lambda p: p.key = 'countryHint')[1].value.string_value
           AS country_hint
FROM event_log
WHERE event_name = 'store_open'
