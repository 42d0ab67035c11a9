-- Every step from one screen to the next, or to null where the next is the same or there is none.
WITH events AS (
    SELECT *, app_info.id,
           list_filter(event_params, lambda p: p.key = 'screen')[1].value.string_value AS screen
    FROM event_log
    WHERE user_pseudo_id IS NOT NULL AND event_name = 'screen_open'
)
SELECT id, screen, nullif(lead(screen) OVER in_order, screen) AS next_screen
FROM events
WHERE screen IS NOT NULL
WINDOW in_order AS (
    PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY event_timestamp, screen
)
