-- uses: top_categories
SELECT task_id, category_id, session_id, count(*) AS click_count
FROM (SELECT task_id, session_id, click_category_id AS category_id FROM task_action)
SEMI JOIN filtered_sessions USING (task_id, session_id)
SEMI JOIN top_categories USING (task_id, category_id)
GROUP BY task_id, category_id, session_id
QUALIFY row_number() OVER (PARTITION BY task_id, category_id ORDER BY count(*) DESC, session_id) <= 10
