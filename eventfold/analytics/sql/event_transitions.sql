WITH steps AS (
    SELECT app_info.id, event_name AS from_event, lead(event_name) OVER in_order AS to_event,
           (lead(event_timestamp) OVER in_order - event_timestamp) / 1e6 AS gap
    FROM event_log
    WHERE user_pseudo_id IS NOT NULL
    WINDOW in_order AS (
        PARTITION BY user_pseudo_id, app_info.id, platform, event_date
        ORDER BY event_timestamp, event_name
    )
)
SELECT id, from_event, to_event, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY id, from_event) AS share,
       avg(gap) AS avg_gap_secs
FROM steps
GROUP BY id, from_event, to_event
