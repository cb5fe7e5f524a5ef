-- uses: session_rollup
SELECT session_rollup.*, age, professional, city, sex
FROM session_rollup JOIN (SELECT DISTINCT * FROM user_info) USING (user_id)
