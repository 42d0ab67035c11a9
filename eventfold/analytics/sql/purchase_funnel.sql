WITH visits AS (
    SELECT event_date, app_info.id, platform, user_pseudo_id,
           min(event_timestamp) FILTER (event_name = 'store_open') AS opened,
           list(event_timestamp) FILTER (event_name = 'checkout') AS checkouts,
           list(event_timestamp) FILTER (event_name = 'purchase') AS purchases
    FROM event_log
    WHERE user_pseudo_id IS NOT NULL
    GROUP BY ALL
), second_steps AS (
    SELECT *, list_min([t FOR t IN checkouts IF t >= opened]) AS checked_out FROM visits
), third_steps AS (
    SELECT *, list_min([t FOR t IN purchases IF t >= checked_out]) AS purchased FROM second_steps
)
SELECT event_date, id, platform, count(*) AS n_opened, count(checked_out) AS n_checked_out,
       count(purchased) AS n_purchased, avg((purchased - opened) / 1e6) AS avg_secs_to_purchase
FROM third_steps
WHERE opened IS NOT NULL
GROUP BY ALL
