-- uses: session_aggr_stat
SELECT * FROM session_aggr_stat WHERE task_id = 2
