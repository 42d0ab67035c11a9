WITH purchases AS (
    SELECT event_date, user_pseudo_id,
           list_filter(event_params, lambda p: p.key = 'revenueCents')[1].value.int_value AS cents,
           (user_pseudo_id IN (
               SELECT user_pseudo_id FROM event_log WHERE event_name = 'erase_request'
           )) IS NOT TRUE AS stays
    FROM event_log
    WHERE event_name = 'purchase'
)
SELECT event_date, count(*) AS n_before, count(*) FILTER (NOT stays) AS n_erased,
       count(*) FILTER (stays) AS n_after, count(user_pseudo_id) FILTER (stays) AS purchase_times,
       (sum(cents) FILTER (stays))::BIGINT AS revenue_cents
FROM purchases
GROUP BY ALL
