WITH events AS (
    SELECT *, app_info.id,
           if(event_name = 'purchase',
              list_filter(event_params, lambda p: p.key = 'revenueCents')[1].value.int_value,
              NULL) AS cents
    FROM event_log
    WHERE user_pseudo_id IS NOT NULL
), gaps AS (
    SELECT *, (event_timestamp - lag(event_timestamp) OVER in_order <= 1800000000) IS NOT TRUE
        AS opens
    FROM events
    WINDOW in_order AS (PARTITION BY user_pseudo_id, id, platform ORDER BY event_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER in_order AS session_no
    FROM gaps
    WINDOW in_order AS (PARTITION BY user_pseudo_id, id, platform ORDER BY event_timestamp)
)
SELECT user_pseudo_id, id, platform, session_no, min(event_timestamp) AS start_timestamp,
       max(event_timestamp) AS end_timestamp, count(*) AS n_events,
       first(event_name ORDER BY event_timestamp, event_name) AS first_event,
       first(event_name ORDER BY event_timestamp DESC, event_name) AS last_event,
       coalesce(sum(cents), 0)::BIGINT AS revenue_cents
FROM numbered
GROUP BY ALL
