WITH RECURSIVE logins AS (
    SELECT DISTINCT user_pseudo_id,
           list_filter(event_params, lambda p: p.key = 'accountID')[1].value.string_value AS account
    FROM event_log
    WHERE event_name = 'login' AND user_pseudo_id IS NOT NULL AND account <> ''
), reached (user_pseudo_id, other) AS (
    SELECT user_pseudo_id, user_pseudo_id FROM event_log WHERE user_pseudo_id IS NOT NULL
    UNION
    SELECT reached.user_pseudo_id, theirs.user_pseudo_id
    FROM reached
    JOIN logins AS own ON own.user_pseudo_id = reached.other
    JOIN logins AS theirs ON theirs.account = own.account
)
SELECT reached.user_pseudo_id, min(other) AS person_id, count(DISTINCT other) AS n_users,
       count(DISTINCT account) AS n_accounts
FROM reached LEFT JOIN logins ON logins.user_pseudo_id = reached.other
GROUP BY ALL
