-- uses: parsed_action
WITH marked AS (
    SELECT user_id, session_id, moment,
           coalesce(date_diff('second', lag(moment) OVER (PARTITION BY user_id ORDER BY moment), moment) > 1800, true)
               AS opens
    FROM parsed_action WHERE user_id <> 0 AND moment IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY moment) AS visit_number FROM marked
)
SELECT user_id, visit_number, min(moment)::VARCHAR AS start_time, max(moment)::VARCHAR AS end_time,
       date_diff('second', min(moment), max(moment)) AS visit_length, count(*) AS step_length,
       count(DISTINCT session_id) AS session_count
FROM numbered GROUP BY user_id, visit_number
