WITH RECURSIVE sign_ins AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY session_id) AS host, session_id
    FROM user_visit_action WHERE user_id <> 0
), links AS (
    SELECT DISTINCT unnest([user_id, host]) AS user_id, unnest([host, user_id]) AS linked
    FROM sign_ins WHERE session_id IS NOT NULL
), reached (user_id, origin) AS (
    SELECT DISTINCT user_id, user_id FROM sign_ins
    UNION
    SELECT linked, origin FROM reached JOIN links USING (user_id) WHERE origin < linked
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached GROUP BY user_id
