WITH events AS (
    SELECT *, app_info.id
    FROM event_log
    WHERE user_pseudo_id IS NOT NULL
), members AS (
    SELECT user_pseudo_id, id, min(event_date) AS cohort_date
    FROM events
    WHERE event_name = 'first_launch'
    GROUP BY ALL
), member_days AS (
    SELECT *, unnest(generate_series(0, last_date - cohort_date))::INT AS day_no
    FROM members, (SELECT max(event_date) AS last_date FROM event_log)
)
SELECT m.id, cohort_date, day_no, count(DISTINCT m.user_pseudo_id) AS cohort_size,
       count(DISTINCT e.user_pseudo_id) AS n_active, n_active / cohort_size AS retention
FROM member_days AS m
LEFT JOIN events AS e
    ON e.user_pseudo_id = m.user_pseudo_id AND e.id IS NOT DISTINCT FROM m.id
   AND e.event_date = cohort_date + day_no
GROUP BY m.id, cohort_date, day_no
