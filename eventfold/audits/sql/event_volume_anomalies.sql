WITH calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS day
    FROM event_log
), counts AS (
    SELECT app_info.id, event_name, day, count(*) FILTER (event_date = day) AS n_rows
    FROM event_log, calendar
    GROUP BY ALL
)
SELECT id, event_name, day AS event_date, n_rows,
       (median(n_rows) OVER week_before)::BIGINT AS baseline,
       (mad(n_rows) OVER week_before)::BIGINT AS spread,
       abs(n_rows - baseline) > 5 * greatest(spread, 1) AS is_anomaly
FROM counts
WINDOW week_before AS (
    PARTITION BY id, event_name ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER week_before = 7
