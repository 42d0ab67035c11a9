WITH ads AS (
    SELECT event_name, event_timestamp, user_pseudo_id,
           list_filter(event_params, lambda p: p.key = 'requestId')[1].value.int_value
               AS request_id,
           list_filter(event_params, lambda p: p.key = 'adNetwork')[1].value.string_value
               AS ad_network
    FROM event_log
)
SELECT request_id, v.event_timestamp AS view_timestamp, t.event_timestamp AS tap_timestamp,
       v.user_pseudo_id, v.ad_network
FROM ads AS v JOIN ads AS t USING (request_id)
WHERE v.event_name = 'ad_view' AND t.event_name = 'ad_tap'
  AND t.event_timestamp - v.event_timestamp BETWEEN 0 AND 600000000
