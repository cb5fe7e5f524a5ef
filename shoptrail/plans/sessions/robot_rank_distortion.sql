-- uses: category_ranking, suspect_robot_sessions
WITH people AS (
    SELECT category_id,
           sum(clicked)::BIGINT AS click_count, sum(ordered)::BIGINT AS order_count, sum(paid)::BIGINT AS pay_count,
           row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INT
               AS category_rank
    FROM category_mention ANTI JOIN suspect_robot_sessions USING (session_id)
    GROUP BY category_id QUALIFY category_rank <= 10
)
SELECT people.*, everyone.click_count - people.click_count AS robot_clicks,
       CASE WHEN everyone.category_rank <= 10 THEN everyone.category_rank::INT END AS rank_with_robots
FROM people JOIN category_ranking everyone USING (category_id)
