WITH flat AS (
    SELECT event_date, event_timestamp, user_pseudo_id, app_info.id, platform, geo.country,
           list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS group_id,
           list_filter(event_params, lambda p: p.key = 'levelNo')[1].value.int_value AS level_no
    FROM event_log
    WHERE event_name = 'level_start'
), filled AS (
    SELECT * EXCLUDE (country, group_id),
           arg_min(country, (event_timestamp, country)) OVER user_day AS country,
           arg_min(group_id, (event_timestamp, group_id)) OVER user_day AS group_id
    FROM flat
    WINDOW user_day AS (PARTITION BY user_pseudo_id, id, platform, event_date)
)
SELECT event_date, id, platform,
       level_no,
       country, group_id,
       count(user_pseudo_id) AS level_start_times,
       count(DISTINCT user_pseudo_id) AS players
FROM filled
GROUP BY ALL
