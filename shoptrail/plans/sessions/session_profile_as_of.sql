-- uses: session_rollup
WITH versions AS (
    SELECT * FROM user_info_change
    UNION ALL BY NAME
    SELECT *, '-infinity'::TIMESTAMP AS changed_at, 'insert' AS op FROM user_info
)
SELECT session_id, s.user_id, start_time, age, professional, city, sex, change_id
FROM session_rollup s JOIN versions v ON s.user_id = v.user_id AND changed_at <= start_time::TIMESTAMP
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY changed_at DESC, change_id DESC) = 1 AND op <> 'delete'
