SELECT date_trunc('hour', make_timestamp(event_timestamp)) AS hour_start, app_info.id, event_name,
       count(*) AS n_rows, count(user_pseudo_id) AS event_times,
       count(*) FILTER (received_at > make_timestamp(event_timestamp) + INTERVAL 1 HOUR) AS n_late
FROM event_log
GROUP BY ALL
