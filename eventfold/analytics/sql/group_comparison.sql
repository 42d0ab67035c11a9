WITH events AS (
    SELECT *, app_info.id,
           list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS seen,
           if(event_name = 'purchase',
              list_filter(event_params, lambda p: p.key = 'revenueCents')[1].value.int_value,
              NULL) AS cents
    FROM event_log
    WHERE user_pseudo_id IS NOT NULL
), members AS (
    SELECT user_pseudo_id, id, count(DISTINCT seen) AS n_groups, coalesce(sum(cents), 0) AS cents,
           first(seen ORDER BY event_timestamp, seen) FILTER (seen IS NOT NULL) AS group_id
    FROM events
    GROUP BY ALL
), arms AS (
    SELECT id, group_id, count(*) AS n_users, count(*) FILTER (n_groups > 1) AS n_switchers,
           avg(cents) AS mean_cents, var_samp(cents) AS var_cents
    FROM members
    WHERE group_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(group_id = first(group_id) OVER app, NULL,
             (mean_cents - first(mean_cents) OVER app)
             / nullif(sqrt(var_cents / n_users + first(var_cents / n_users) OVER app), 0))
                 AS welch_t
FROM arms
WINDOW app AS (PARTITION BY id ORDER BY group_id)
