WITH $usable_lines,
$parameter_columns,
grown AS (
    SELECT *, event_date <= (SELECT max(event_date) - 14 FROM event_log) AS expired
    FROM (SELECT *, true AS is_old FROM event_log UNION ALL SELECT *, false FROM event_increment)
    WHERE event_name IN (SELECT event_name FROM event_types WHERE has_table)
), admitted AS (
    FROM grown WHERE NOT expired
), kept AS (
    FROM admitted WHERE is_old
), inserted AS (
    FROM admitted AS s
    WHERE NOT EXISTS (
        FROM kept AS t
        WHERE t.user_pseudo_id = s.user_pseudo_id
          AND t.app_info.id = s.app_info.id
          AND t.platform = s.platform
          AND t.event_name = s.event_name AND t.event_timestamp = s.event_timestamp
    )
)
SELECT event_name, event_date, expired,
       count(*) FILTER (is_old AND NOT is_inserted) AS n_created,
       count(*) FILTER (is_old AND NOT is_inserted AND NOT expired) AS n_kept,
       count(*) FILTER (is_inserted OR is_old AND NOT expired) AS n_final
FROM (SELECT *, false AS is_inserted FROM grown UNION ALL SELECT *, true FROM inserted)
GROUP BY ALL
