WITH RECURSIVE invitations AS (
    SELECT user_pseudo_id, event_timestamp,
           list_filter(event_params, lambda p: p.key = 'inviter')[1].value.string_value AS sender
    FROM event_log
    WHERE event_name = 'invite_accept' AND sender <> user_pseudo_id
), invited AS (
    SELECT user_pseudo_id, first(sender ORDER BY event_timestamp, sender) AS inviter
    FROM invitations
    GROUP BY ALL
), chains AS (
    SELECT user_pseudo_id, inviter AS root_user, 1::BIGINT AS depth
    FROM invited
    WHERE inviter NOT IN (SELECT user_pseudo_id FROM invited)
    UNION ALL
    SELECT invited.user_pseudo_id, root_user, depth + 1
    FROM invited JOIN chains ON invited.inviter = chains.user_pseudo_id
)
SELECT user_pseudo_id, inviter, root_user, depth,
       nullif(count(root_user) OVER (PARTITION BY root_user), 0) AS tree_size
FROM invited LEFT JOIN chains USING (user_pseudo_id)
