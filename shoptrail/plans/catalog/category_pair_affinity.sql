WITH clicked AS (
    SELECT session_id, click_category_id AS category_id, count(*) OVER (PARTITION BY click_category_id) AS sessions
    FROM user_visit_action WHERE session_id IS NOT NULL AND click_category_id IS NOT NULL
    GROUP BY session_id, click_category_id
)
SELECT a.category_id AS category_a, b.category_id AS category_b, a.sessions AS sessions_a, b.sessions AS sessions_b,
       count(*) AS sessions_both,
       count(*) * (SELECT count(DISTINCT session_id) FROM clicked) / (a.sessions * b.sessions) AS lift
FROM clicked a JOIN clicked b ON a.session_id = b.session_id AND a.category_id < b.category_id
GROUP BY a.category_id, b.category_id, a.sessions, b.sessions
