WITH events AS (
    SELECT *, app_info.id,
           row_number() OVER () AS row_id,
           list_filter(event_params, lambda p: p.key = 'revenueCents')[1].value.int_value AS cents,
           list_filter(event_params, lambda p: p.key = 'campaign')[1].value.string_value AS campaign
    FROM event_log
), touches AS (
    FROM events WHERE event_name IN ('first_launch', 'promo_open') AND campaign IS NOT NULL
)
SELECT p.user_pseudo_id, p.id, p.event_timestamp, p.cents AS revenue_cents, t.campaign,
       t.event_timestamp AS touch_timestamp
FROM events AS p
LEFT JOIN touches AS t
    ON t.user_pseudo_id = p.user_pseudo_id AND t.id = p.id
   AND p.event_timestamp - t.event_timestamp BETWEEN 0 AND 168 * 3600000000
WHERE p.event_name = 'purchase'
QUALIFY row_number() OVER (PARTITION BY p.row_id ORDER BY t.event_timestamp DESC, t.campaign) = 1
