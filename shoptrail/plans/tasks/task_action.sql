-- uses: task_params, parsed_action
-- Every runnable task with every action in its date range.
SELECT task_id, parsed_action.*
FROM task_params
JOIN parsed_action ON (start_date IS NULL OR date >= start_date) AND (end_date IS NULL OR date <= end_date)
WHERE runnable
