-- uses: task_session
SELECT task_id, count(session_id) AS in_range,
       count(*) FILTER (has_user) AS with_user,
       count(*) FILTER (past_age) AS after_age,
       count(*) FILTER (past_professional) AS after_professional,
       count(*) FILTER (past_city) AS after_city,
       count(*) FILTER (past_sex) AS after_sex,
       count(*) FILTER (past_keywords) AS after_keywords,
       count(*) FILTER (passes) AS after_categories
FROM task_params LEFT JOIN task_session USING (task_id)
WHERE runnable GROUP BY task_id
