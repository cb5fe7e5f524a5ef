-- uses: parsed_action
SELECT moment::DATE::VARCHAR AS date, user_id, session_id, page_id, moment::VARCHAR AS action_time, search_keyword,
       click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids,
       count(*) AS copies
FROM parsed_action WHERE session_id IS NOT NULL AND moment IS NOT NULL GROUP BY ALL
