WITH flat AS (
    SELECT event_date, event_timestamp, user_pseudo_id, app_info.id, platform, geo.country,
           date_trunc('week', event_date)::DATE AS week_start,
           list_filter(event_params, lambda p: p.key = 'revenueCents')[1].value.int_value AS cents
    FROM event_log
    WHERE event_name = 'purchase'
), filled AS (
    SELECT * EXCLUDE (country),
           arg_min(country, (event_timestamp, country)) OVER user_day AS country
    FROM flat
    WINDOW user_day AS (PARTITION BY user_pseudo_id, id, platform, event_date)
)
SELECT CASE grouping(week_start, id, country)
           WHEN 0 THEN 'country' WHEN 1 THEN 'app' WHEN 3 THEN 'week' ELSE 'total'
       END AS grain,
       week_start, id, country, count(user_pseudo_id) AS purchase_times,
       sum(cents)::BIGINT AS revenue_cents, count(DISTINCT user_pseudo_id) AS buyers
FROM filled
GROUP BY ROLLUP (week_start, id, country)
HAVING count(*) > 0
