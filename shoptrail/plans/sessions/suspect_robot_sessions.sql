-- uses: session_rollup
WITH spans AS (
    SELECT session_id,
           count(moment) OVER (PARTITION BY session_id ORDER BY moment
                               RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS actions
    FROM parsed_action
)
SELECT session_id, step_length, visit_length, peak_minute_actions,
       step_length > 1000 AS too_many, visit_length > 86400 AS too_long, peak_minute_actions > 60 AS too_fast
FROM session_rollup JOIN (SELECT session_id, max(actions) AS peak_minute_actions FROM spans GROUP BY session_id)
    USING (session_id)
WHERE too_many OR too_long OR too_fast
