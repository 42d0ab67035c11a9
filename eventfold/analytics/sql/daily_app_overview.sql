WITH events AS (
    SELECT *, app_info.id,
           if(event_name = 'purchase',
              list_filter(event_params, lambda p: p.key = 'revenueCents')[1].value.int_value,
              NULL) AS cents,
           if(event_name = 'ad_view',
              list_filter(event_params, lambda p: p.key = 'revenueMicros')[1].value.int_value,
              NULL) AS micros,
           min(event_date) OVER (PARTITION BY user_pseudo_id, app_info.id, platform) AS first_date
    FROM event_log
)
SELECT event_date, id, platform, count(DISTINCT user_pseudo_id) AS active_users,
       count(DISTINCT user_pseudo_id) FILTER (event_date = first_date) AS new_users,
       count(DISTINCT user_pseudo_id) FILTER (event_name = 'purchase') AS buyers,
       coalesce(sum(cents), 0)::BIGINT AS revenue_cents,
       coalesce(sum(micros), 0)::BIGINT AS revenue_micros,
       (revenue_cents + revenue_micros / 10000) / nullif(active_users, 0) AS cents_per_user
FROM events
GROUP BY event_date, id, platform
