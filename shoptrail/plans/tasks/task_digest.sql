-- uses: session_aggr_stat, extract_quota, top_session_detail
-- What the five result tables hold for every runnable task.
SELECT task_id, 'session_aggr_stat' AS result_table, 'all' AS item, session_count AS amount FROM session_aggr_stat
UNION ALL
SELECT task_id, 'session_random_extract', 'all', coalesce(sum(quota), 0)::BIGINT
FROM session_aggr_stat LEFT JOIN extract_quota USING (task_id) GROUP BY task_id
UNION ALL
SELECT task_id, 'top10_category', category_id::VARCHAR, click_count FROM top_categories
UNION ALL
SELECT task_id, 'top10_session', category_id || ':' || session_id, click_count FROM top_sessions
UNION ALL
SELECT task_id, 'session_detail', session_id, count(*) FROM top_session_detail GROUP BY task_id, session_id
