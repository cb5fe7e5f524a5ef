-- uses: session_with_user
WITH sessions AS (
    SELECT coalesce(nullif(sex, ''), 'unknown') AS sex, coalesce(nullif(city, ''), 'unknown') AS city,
           CASE WHEN age >= 0 THEN (age // 10 * 10)::VARCHAR ELSE 'unknown' END AS age_decade,
           user_id, visit_length, step_length,
           session_id IN (SELECT session_id FROM user_visit_action WHERE order_category_ids IS NOT NULL) AS ordered
    FROM session_with_user
)
SELECT sex, age_decade, city, count(*) AS session_count, count(DISTINCT user_id) AS user_count,
       count(*) FILTER (ordered) AS ordering_sessions,
       avg(visit_length) AS mean_visit_length, avg(step_length) AS mean_step_length
FROM sessions GROUP BY CUBE (sex, age_decade, city) HAVING count(*) > 0
