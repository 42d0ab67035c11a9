WITH grown AS (FROM event_log UNION ALL FROM event_increment)
SELECT event_date, count(*) AS n_rows, count(DISTINCT user_pseudo_id) AS n_users,
       count(DISTINCT (user_pseudo_id, app_info.id, platform, geo.country)) AS n_cluster_keys,
       sum(list_filter(event_params, lambda p: p.key = 'revenueMicros')[1].value.int_value)::BIGINT
           AS revenue_micros
FROM grown
WHERE event_name = 'ad_view'
GROUP BY ALL
