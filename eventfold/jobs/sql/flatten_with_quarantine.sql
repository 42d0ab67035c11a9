WITH opens AS (
    SELECT event_date, event_timestamp, user_pseudo_id,
           list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS group_id,
           list_filter(event_params, lambda p: p.key = 'screen')[1].value.string_value AS screen,
           list_filter(event_params, lambda p: p.key = 'dwellMs')[1].value.string_value AS dwell,
           try_cast(regexp_extract(dwell, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS BIGINT)
               AS dwell_ms,
           [p.key FOR p IN event_params IF p.key IN ('group_id', 'screen', 'dwellMs')] AS selected,
           CASE WHEN len(selected) > list_unique(selected) THEN 'repeated_key'
                WHEN dwell IS NOT NULL AND dwell_ms IS NULL THEN 'bad_cast'
                ELSE 'ok' END AS status
    FROM event_log
    WHERE event_name = 'screen_open'
)
SELECT event_date, event_timestamp, user_pseudo_id, status,
       if(status = 'ok', group_id, NULL) AS group_id, if(status = 'ok', screen, NULL) AS screen,
       if(status = 'ok', dwell_ms, NULL) AS dwell_ms
FROM opens
