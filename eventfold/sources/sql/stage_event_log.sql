WITH grown AS (FROM event_log UNION ALL FROM event_increment)
SELECT event_name, event_date, count(*) AS n_rows,
       count(*) FILTER (event_params IS NULL) AS n_null_lists,
       coalesce(sum(len(event_params)), 0)::BIGINT AS n_entries,
       min(event_timestamp) AS first_timestamp, max(event_timestamp) AS last_timestamp
FROM grown
WHERE event_name NOT IN (SELECT event_name FROM event_rules WHERE raw_excluded AND NOT has_report)
GROUP BY ALL
