WITH events AS (
    SELECT *, app_info.id,
           list_filter(event_params, lambda p: p.key = 'adNetwork')[1].value.string_value
               AS ad_network,
           if(event_name = 'ad_view',
              list_filter(event_params, lambda p: p.key = 'revenueMicros')[1].value.int_value,
              NULL) AS micros
    FROM event_log
    WHERE event_name IN ('ad_request', 'ad_view', 'ad_tap')
)
SELECT event_date, id, ad_network,
       count(user_pseudo_id) FILTER (event_name = 'ad_request') AS ad_request_times,
       count(user_pseudo_id) FILTER (event_name = 'ad_view') AS ad_view_times,
       count(user_pseudo_id) FILTER (event_name = 'ad_tap') AS ad_tap_times,
       sum(micros)::BIGINT AS revenue_micros,
       ad_view_times / nullif(ad_request_times, 0) AS fill_rate,
       ad_tap_times / nullif(ad_view_times, 0) AS tap_rate
FROM events
GROUP BY event_date, id, ad_network
