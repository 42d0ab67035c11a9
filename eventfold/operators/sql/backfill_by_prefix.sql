WITH flat AS (
    SELECT event_date, event_timestamp, user_pseudo_id, app_info.id, platform, geo.country,
           app_info.version,
           list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS group_id_0,
           list_filter(event_params, lambda p: p.key = 'groupId')[1].value.string_value
               AS group_id_1,
           list_filter(event_params, lambda p: p.key = 'entryPoint')[1].value.string_value
               AS entry_point,
           list_filter(event_params, lambda p: p.key = 'countryHint')[1].value.string_value
               AS country_hint
    FROM event_log
    WHERE event_name = 'store_open'
), filled AS (
    SELECT * EXCLUDE (group_id_0, group_id_1, country_hint, country, version),
           arg_min(group_id_0, (event_timestamp, group_id_0)) OVER user_day AS group_id_0,
           arg_min(group_id_1, (event_timestamp, group_id_1)) OVER user_day AS group_id_1,
           arg_min(country_hint, (event_timestamp, country_hint)) OVER user_day AS country_hint,
           arg_min(country, (event_timestamp, country)) OVER user_day AS country,
           arg_min(version, (event_timestamp, version)) OVER user_day AS version
    FROM flat
    WINDOW user_day AS (PARTITION BY user_pseudo_id, id, platform, event_date)
)
FROM filled
