WITH erased AS (
    SELECT user_id FROM user_info_change WHERE user_id <> 0
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1 AND op = 'delete'
), their_sessions AS (
    SELECT session_id FROM user_visit_action SEMI JOIN erased USING (user_id)
)
SELECT a.* FROM user_visit_action a
ANTI JOIN erased e ON a.user_id = e.user_id
ANTI JOIN their_sessions s ON a.session_id = s.session_id AND coalesce(a.user_id, 0) = 0
