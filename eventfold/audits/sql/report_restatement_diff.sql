WITH versions AS (
    SELECT *, false AS is_new FROM event_log
    UNION ALL SELECT *, true FROM event_log
    UNION ALL SELECT *, true FROM event_increment
), flat AS (
    SELECT is_new, event_date, event_timestamp, user_pseudo_id, app_info.id, platform, geo.country,
           list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS group_id,
           list_filter(event_params, lambda p: p.key = 'revenueCents')[1].value.int_value AS cents
    FROM versions
    WHERE event_name = 'purchase'
), filled AS (
    SELECT * EXCLUDE (country, group_id),
           arg_min(country, (event_timestamp, country)) OVER user_day AS country,
           arg_min(group_id, (event_timestamp, group_id)) OVER user_day AS group_id
    FROM flat
    WINDOW user_day AS (PARTITION BY is_new, user_pseudo_id, id, platform, event_date)
), compared AS (
    SELECT event_date, id, platform, country, group_id,
           (sum((user_pseudo_id IS NOT NULL)::INT) FILTER (NOT is_new))::BIGINT AS old_times,
           (sum((user_pseudo_id IS NOT NULL)::INT) FILTER (is_new))::BIGINT AS new_times,
           (sum(cents) FILTER (NOT is_new))::BIGINT AS old_cents,
           (sum(cents) FILTER (is_new))::BIGINT AS new_cents
    FROM filled
    GROUP BY ALL
)
SELECT event_date, id, platform, country, group_id,
       CASE WHEN old_times IS NULL THEN 'added' WHEN new_times IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       old_times, new_times, old_cents, new_cents
FROM compared
WHERE old_times IS DISTINCT FROM new_times OR old_cents IS DISTINCT FROM new_cents
