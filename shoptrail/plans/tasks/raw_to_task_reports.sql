-- uses: upload_ingest, user_info_merge
WITH arrived AS (
    SELECT * FROM user_visit_action
    UNION ALL BY NAME
    SELECT * EXCLUDE (upload_id, element_index, status) FROM upload_ingest WHERE status = 'ok'
), cleansed AS (
    WITH user_visit_action AS (FROM arrived) SELECT * EXCLUDE (copies) FROM (<action_cleanse>)
)
SELECT * FROM (WITH user_visit_action AS (FROM cleansed), user_info AS (FROM user_info_merge) FROM (<task_digest>))
