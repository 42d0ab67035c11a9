WITH events AS (
    SELECT *, app_info.id,
           list_filter(event_params, lambda p: p.key = 'channel')[1].value.string_value AS sent,
           if(event_name = 'purchase',
              list_filter(event_params, lambda p: p.key = 'revenueCents')[1].value.int_value,
              NULL) AS cents,
           if(event_name = 'ad_view',
              list_filter(event_params, lambda p: p.key = 'revenueMicros')[1].value.int_value,
              NULL) AS micros
    FROM event_log
    WHERE user_pseudo_id IS NOT NULL
), members AS (
    SELECT user_pseudo_id, id, min(event_date) AS cohort_date,
           first(sent ORDER BY event_timestamp, sent) FILTER (sent IS NOT NULL) AS channel
    FROM events
    WHERE event_name = 'first_launch'
    GROUP BY ALL
), member_days AS (
    SELECT *, unnest(generate_series(0, last_date - cohort_date))::INT AS day_no
    FROM members, (SELECT max(event_date) AS last_date FROM event_log)
)
SELECT m.id, channel, day_no, count(DISTINCT m.user_pseudo_id) AS n_users,
       coalesce(sum(cents), 0)::BIGINT AS revenue_cents,
       coalesce(sum(micros), 0)::BIGINT AS revenue_micros
FROM member_days AS m
LEFT JOIN events AS e
    ON e.user_pseudo_id = m.user_pseudo_id AND e.id IS NOT DISTINCT FROM m.id
   AND e.event_date BETWEEN cohort_date AND cohort_date + day_no
GROUP BY ALL
