WITH flat AS (
    SELECT event_name, event_date, event_timestamp, user_pseudo_id, app_info.id, platform,
           geo.country,
           list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS group_id
    FROM event_log
), filled AS (
    SELECT *,
           arg_min(country, (event_timestamp, country)) OVER user_day AS first_country,
           arg_min(group_id, (event_timestamp, group_id)) OVER user_day AS first_group
    FROM flat
    WINDOW user_day AS (PARTITION BY event_name, user_pseudo_id, id, platform, event_date)
), attributes AS (
    SELECT event_name, event_date, 'country' AS attribute, country AS own, first_country AS given
    FROM filled
    UNION ALL
    SELECT event_name, event_date, 'group_id', group_id::VARCHAR, first_group::VARCHAR FROM filled
)
SELECT event_name, event_date, attribute, count(*) AS n_rows,
       count(*) FILTER (own = given) AS n_kept, count(*) FILTER (own <> given) AS n_overwritten,
       count(given) FILTER (own IS NULL) AS n_filled,
       count(*) FILTER (given IS NULL) AS n_still_null
FROM attributes
GROUP BY ALL
