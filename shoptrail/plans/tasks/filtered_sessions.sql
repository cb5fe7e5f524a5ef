-- uses: task_session
SELECT task_id, session_id, user_id, started::VARCHAR AS start_time, visit_length, step_length
FROM task_session WHERE passes
