WITH flat AS (
    SELECT event_name, event_date, event_timestamp, user_pseudo_id, app_info.id, platform,
           geo.country,
           list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS group_id
    FROM event_log
)
SELECT * EXCLUDE (country, group_id),
       arg_min(country, (event_timestamp, country)) OVER user_day AS country,
       arg_min(group_id, (event_timestamp, group_id)) OVER user_day AS group_id
FROM flat
WINDOW user_day AS (PARTITION BY event_name, user_pseudo_id, id, platform, event_date)
