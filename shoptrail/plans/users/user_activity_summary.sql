-- uses: parsed_action
WITH favourites AS (
    SELECT user_id, click_category_id AS top_category_id
    FROM user_visit_action WHERE click_category_id IS NOT NULL GROUP BY user_id, click_category_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, click_category_id) = 1
)
SELECT u.user_id, count(a.user_id) AS action_count, count(DISTINCT session_id) AS session_count,
       count(order_category_ids) AS order_rows, count(pay_category_ids) AS pay_rows,
       count(DISTINCT moment::DATE) AS active_days, min(moment)::VARCHAR AS first_time,
       max(moment)::VARCHAR AS last_time,
       top_category_id
FROM (SELECT DISTINCT user_id FROM user_info) u
LEFT JOIN parsed_action a ON a.user_id = u.user_id
LEFT JOIN favourites f ON f.user_id = u.user_id
GROUP BY u.user_id, top_category_id
