WITH events AS (
    SELECT user_pseudo_id, app_info.id, platform, event_name, event_timestamp, event_date,
           received_at, user_pseudo_id IS NULL OR app_info.id IS NULL OR platform IS NULL AS alone
    FROM (FROM event_log UNION ALL FROM event_increment)
)
SELECT * EXCLUDE (alone), if(alone, 1, count(*) OVER copies) AS n_copies
FROM events
WINDOW copies AS (PARTITION BY user_pseudo_id, id, platform, event_name, event_timestamp)
QUALIFY alone OR row_number() OVER (copies ORDER BY received_at, event_date) = 1
