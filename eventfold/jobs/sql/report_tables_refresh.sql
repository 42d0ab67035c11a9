WITH $usable_lines,
$parameter_columns,
versions AS (
    SELECT *, false AS is_new FROM event_log
    UNION ALL SELECT *, true FROM event_log
    UNION ALL SELECT *, true FROM event_increment
), flat AS (
    SELECT is_new, event_name, event_date, event_timestamp, user_pseudo_id,
           app_info.id, platform, geo.country,
           list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS group_id
    FROM versions
    WHERE event_name IN (SELECT event_name FROM event_types WHERE has_report)
), filled AS (
    SELECT * EXCLUDE (country, group_id),
           arg_min(country, (event_timestamp, country)) OVER user_day AS country,
           arg_min(group_id, (event_timestamp, group_id)) OVER user_day AS group_id
    FROM flat
    WINDOW user_day AS (PARTITION BY is_new, event_name, user_pseudo_id, id, platform, event_date)
)
SELECT event_name, event_date, id, platform, country, group_id,
       (sum((user_pseudo_id IS NOT NULL)::INT) FILTER (NOT is_new))::BIGINT AS times_before,
       (sum((user_pseudo_id IS NOT NULL)::INT) FILTER (is_new))::BIGINT AS times_after,
       event_date IN (SELECT event_date FROM event_increment) AS refreshed
FROM filled
GROUP BY event_name, event_date, id, platform, country, group_id
