-- uses: filtered_sessions, category_mention
SELECT task_id, category_id,
       sum(clicked)::BIGINT AS click_count, sum(ordered)::BIGINT AS order_count, sum(paid)::BIGINT AS pay_count
FROM category_mention JOIN filtered_sessions USING (session_id) JOIN task_params USING (task_id)
WHERE (start_date IS NULL OR date >= start_date) AND (end_date IS NULL OR date <= end_date)
GROUP BY task_id, category_id
QUALIFY row_number() OVER (PARTITION BY task_id
                           ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) <= 10
