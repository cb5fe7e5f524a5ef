-- uses: category_mention
WITH touched AS (
    SELECT category_id, max(clicked) AS clicked, max(ordered) AS ordered, max(paid) AS paid
    FROM category_mention WHERE session_id IS NOT NULL GROUP BY session_id, category_id
)
SELECT category_id, count(*) AS click_sessions, sum(ordered)::BIGINT AS order_sessions,
       sum(ordered * paid)::BIGINT AS pay_sessions,
       order_sessions / click_sessions AS order_rate, pay_sessions / nullif(order_sessions, 0) AS pay_rate
FROM touched WHERE clicked = 1 GROUP BY category_id
