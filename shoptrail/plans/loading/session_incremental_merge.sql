-- uses: session_rollup
SELECT * FROM session_rollup
JOIN (SELECT session_id, count(DISTINCT date) AS filed_days FROM user_visit_action GROUP BY session_id)
    USING (session_id)
