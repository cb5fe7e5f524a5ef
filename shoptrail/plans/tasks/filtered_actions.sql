-- uses: action_date_range, filtered_sessions
SELECT * FROM action_date_range WHERE session_id IN (SELECT session_id FROM filtered_sessions WHERE task_id = 2)
