-- uses: category_mention, session_with_user
SELECT city, category_id,
       sum(clicked)::BIGINT AS click_count, sum(ordered)::BIGINT AS order_count, sum(paid)::BIGINT AS pay_count,
       row_number() OVER (PARTITION BY city
                          ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INT
                              AS category_rank
FROM category_mention JOIN session_with_user USING (session_id)
WHERE city <> '' GROUP BY city, category_id QUALIFY category_rank <= 10
