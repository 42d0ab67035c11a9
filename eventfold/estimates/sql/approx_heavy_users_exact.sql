WITH events AS (
    SELECT *, app_info.id
    FROM event_log
    WHERE user_pseudo_id IS NOT NULL
)
SELECT id, user_pseudo_id, (sum(count(*)) OVER (PARTITION BY id))::BIGINT AS app_events,
       count(*) AS n_events
FROM events
GROUP BY id, user_pseudo_id
