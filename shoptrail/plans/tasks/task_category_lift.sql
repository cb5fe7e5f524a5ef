-- uses: task_session
WITH sides AS (
    SELECT task_id, count(*) FILTER (passes) AS n, count(*) FILTER (passes IS NOT TRUE) AS m
    FROM task_session GROUP BY task_id HAVING n > 0 AND m > 0
), clickers AS (
    SELECT task_id, click_category_id AS category_id, count(DISTINCT session_id) FILTER (passes) AS a,
           count(DISTINCT session_id) FILTER (passes IS NOT TRUE) AS r
    FROM task_action JOIN task_session USING (task_id, session_id) WHERE click_category_id IS NOT NULL GROUP BY ALL
)
SELECT task_id, category_id, a AS audience_sessions, r AS rest_sessions, (a / n) / nullif(r / m, 0) AS lift,
       (a / n - r / m) / nullif(sqrt((a + r) / (n + m) * (1 - (a + r) / (n + m)) * (1 / n + 1 / m)), 0) AS z_score
FROM clickers JOIN sides USING (task_id)
