WITH flat AS (
    SELECT event_date, event_timestamp, user_pseudo_id, app_info.id, platform, geo.country,
           list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS group_id,
           list_filter(event_params, lambda p: p.key = 'adFormat')[1].value.string_value
               AS ad_format_0,
           list_filter(event_params, lambda p: p.key = 'ad_format')[1].value.int_value::VARCHAR
               AS ad_format_1,
           list_filter(event_params, lambda p: p.key = 'placementId')[1].value.int_value::VARCHAR
               AS placement_id_0,
           list_filter(event_params, lambda p: p.key = 'placement_id')[1].value.int_value::VARCHAR
               AS placement_id_1
    FROM event_log
    WHERE event_name = 'ad_view'
), filled AS (
    SELECT * EXCLUDE (country, group_id),
           arg_min(country, (event_timestamp, country)) OVER user_day AS country,
           arg_min(group_id, (event_timestamp, group_id)) OVER user_day AS group_id
    FROM flat
    WINDOW user_day AS (PARTITION BY user_pseudo_id, id, platform, event_date)
)
SELECT event_date, id, platform,
       ad_format_0, ad_format_1, placement_id_0, placement_id_1,
       country, group_id,
       count(user_pseudo_id) AS ad_view_times
FROM filled
GROUP BY ALL
