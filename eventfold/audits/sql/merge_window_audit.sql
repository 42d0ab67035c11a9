WITH delivered AS (
    SELECT event_name, (
        SELECT min(abs(t.event_date - s.event_date))::INT
        FROM event_log AS t
        WHERE t.user_pseudo_id = s.user_pseudo_id AND t.app_info.id = s.app_info.id
          AND t.platform = s.platform AND t.event_name = s.event_name
          AND t.event_timestamp = s.event_timestamp
    ) AS days_apart
    FROM event_increment AS s
)
SELECT event_name, days_apart, count(*) AS n_rows
FROM delivered
WHERE days_apart IS NOT NULL
GROUP BY ALL
