-- uses: session_aggr_stat, extract_quota, top_session_detail
SELECT task_id, 'done' AS outcome, session_count,
       (SELECT coalesce(sum(quota), 0)::BIGINT FROM extract_quota r WHERE r.task_id = t.task_id) AS sampled_sessions,
       (SELECT count(*) FROM top_categories r WHERE r.task_id = t.task_id) AS top_categories,
       (SELECT count(*) FROM top_sessions r WHERE r.task_id = t.task_id) AS top_sessions,
       (SELECT count(*) FROM top_session_detail r WHERE r.task_id = t.task_id) AS top_detail_rows
FROM session_aggr_stat t
UNION ALL BY NAME
SELECT task_id, 'rejected' AS outcome FROM task_params WHERE NOT runnable
