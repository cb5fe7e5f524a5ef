SELECT session_id, click_category_id AS category_id, count(*) AS click_count,
       count(*) / sum(count(*)) OVER (PARTITION BY session_id) AS click_share
FROM user_visit_action WHERE session_id IS NOT NULL AND click_category_id IS NOT NULL
GROUP BY session_id, click_category_id
