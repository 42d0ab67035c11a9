WITH flat AS (
    SELECT event_date, event_timestamp, user_pseudo_id, app_info.id, platform, geo.country,
           list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS group_id,
           list_filter(event_params, lambda p: p.key = 'score')[1].value.int_value AS score,
           list_filter(event_params, lambda p: p.key = 'outcome')[1].value.string_value AS outcome,
           list_filter(event_params, lambda p: p.key = 'playSecs')[1].value.double_value
               AS play_secs
    FROM event_log
    WHERE event_name = 'level_end'
), filled AS (
    SELECT * EXCLUDE (country, group_id),
           arg_min(country, (event_timestamp, country)) OVER user_day AS country,
           arg_min(group_id, (event_timestamp, group_id)) OVER user_day AS group_id
    FROM flat
    WINDOW user_day AS (PARTITION BY user_pseudo_id, id, platform, event_date)
)
SELECT event_date, id, platform, country, group_id,
       count(user_pseudo_id) AS level_end_times,
       count(*) FILTER (outcome = 'win') AS wins,
       max(score) AS best_score,
       median(score::DOUBLE) AS median_score,
       stddev_samp(score) AS score_stddev,
       avg(play_secs) AS avg_play_secs
FROM filled
GROUP BY ALL
