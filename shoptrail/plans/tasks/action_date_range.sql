-- uses: task_params
SELECT user_visit_action.*
FROM task_params
JOIN user_visit_action ON (start_date IS NULL OR date >= start_date) AND (end_date IS NULL OR date <= end_date)
WHERE runnable AND task_id = 2
