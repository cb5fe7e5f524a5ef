-- uses: task_digest
SELECT * FROM task_digest WHERE task_id = 2
