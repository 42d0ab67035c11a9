WITH events AS (
    SELECT *, app_info.id,
           geo.country,
           list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS group_id,
           if(event_name = 'purchase',
              list_filter(event_params, lambda p: p.key = 'revenueCents')[1].value.int_value,
              NULL) AS cents,
           if(event_name = 'ad_view',
              list_filter(event_params, lambda p: p.key = 'revenueMicros')[1].value.int_value,
              NULL) AS micros,
           if(event_name = 'heartbeat',
              list_filter(event_params, lambda p: p.key = 'engagedMs')[1].value.int_value,
              NULL) AS engaged
    FROM event_log
    WHERE user_pseudo_id IS NOT NULL
)
SELECT user_pseudo_id, id, platform, event_date,
       first(country ORDER BY event_timestamp, country) FILTER (country IS NOT NULL) AS country,
       first(group_id ORDER BY event_timestamp, group_id) FILTER (group_id IS NOT NULL) AS group_id,
       count(*) AS n_events, count(*) FILTER (event_name = 'ad_view') AS n_ad_views,
       count(*) FILTER (event_name = 'purchase') AS n_purchases,
       coalesce(sum(cents), 0)::BIGINT AS revenue_cents,
       coalesce(sum(micros), 0)::BIGINT AS revenue_micros,
       coalesce(sum(engaged), 0)::BIGINT AS engaged_ms
FROM events
GROUP BY ALL
