WITH purchases AS (
    SELECT load_date, event_date, user_pseudo_id, app_info.id, platform, event_timestamp
    FROM (
        SELECT *, '-infinity'::DATE AS load_date FROM event_log
        UNION ALL SELECT *, received_at::DATE FROM event_increment
    )
    WHERE event_name = 'purchase'
), marked AS (
    SELECT *, NOT EXISTS (
        FROM purchases AS t
        WHERE t.load_date < s.load_date AND t.user_pseudo_id = s.user_pseudo_id AND t.id = s.id
          AND t.platform = s.platform AND t.event_timestamp = s.event_timestamp
    ) AS is_stored
    FROM purchases AS s
), loads AS (
    SELECT load_date, event_date, count(*) AS n_delivered,
           count(*) FILTER (is_stored) AS n_inserted, count(user_pseudo_id) AS n_counted
    FROM marked
    GROUP BY ALL
)
SELECT load_date, event_date, n_delivered, n_inserted,
       (sum(n_inserted) OVER so_far)::BIGINT AS raw_rows,
       (sum(n_counted) OVER so_far)::BIGINT AS purchase_times
FROM loads
WINDOW so_far AS (PARTITION BY event_date ORDER BY load_date)
QUALIFY isfinite(load_date)
