WITH views AS (
    SELECT event_date, app_info.id,
           list_filter(event_params, lambda p: p.key = 'placementId')[1].value.int_value AS old,
           list_filter(event_params, lambda p: p.key = 'placement_id')[1].value.int_value AS new,
           list_filter(event_params, lambda p: p.key = 'revenueMicros')[1].value.int_value AS micros
    FROM event_log
    WHERE event_name = 'ad_view'
)
SELECT event_date, id, coalesce(new, old) AS placement, count(*) AS n_rows,
       count(old) FILTER (new IS NULL) AS n_old_only, count(new) FILTER (old IS NULL) AS n_new_only,
       count(*) FILTER (old <> new) AS n_conflicts, sum(micros)::BIGINT AS revenue_micros
FROM views
GROUP BY ALL
