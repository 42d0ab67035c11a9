WITH inserted AS (
    FROM event_increment AS s
    WHERE NOT EXISTS (
        FROM event_log AS t
        WHERE t.user_pseudo_id IS NOT DISTINCT FROM s.user_pseudo_id
          AND t.app_info.id IS NOT DISTINCT FROM s.app_info.id
          AND t.platform IS NOT DISTINCT FROM s.platform
          AND t.event_name = s.event_name AND t.event_timestamp = s.event_timestamp
    )
)
SELECT event_date, event_timestamp, event_name, user_pseudo_id, platform,
       list_filter(event_params, lambda p: p.key = 'requestId')[1].value.int_value AS request_id,
       app_info.id, geo.country
FROM (FROM event_log UNION ALL FROM inserted)
WHERE event_name = 'ad_view'
