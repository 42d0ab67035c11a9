WITH identities AS (
    SELECT user_pseudo_id, app_info.id, platform, event_timestamp,
           count(*) FILTER (NOT is_new) AS n_stored, count(*) FILTER (is_new) AS n_arrived
    FROM (SELECT *, false AS is_new FROM event_log UNION ALL SELECT *, true FROM event_increment)
    WHERE event_name = 'ad_view'
    GROUP BY ALL
), merged AS (
    SELECT *, CASE WHEN user_pseudo_id IS NULL OR id IS NULL OR platform IS NULL THEN n_arrived
                   WHEN n_stored = 0 THEN 1 ELSE 0 END AS n_inserted
    FROM identities
)
SELECT user_pseudo_id, id, platform, event_timestamp, n_stored + n_inserted AS n_rows, n_inserted
FROM merged
