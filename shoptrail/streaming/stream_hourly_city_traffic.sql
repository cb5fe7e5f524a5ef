-- uses: parsed_action
SELECT strftime(moment, '%Y-%m-%d_%H') AS date_hour, coalesce(nullif(city, ''), 'unknown') AS city,
       count(*) AS action_rows,
       count(nullif(search_keyword, '')) AS search_rows, count(click_category_id) AS click_rows,
       count(order_category_ids) AS order_rows, count(pay_category_ids) AS pay_rows
FROM parsed_action LEFT JOIN (SELECT DISTINCT user_id, city FROM user_info) USING (user_id)
WHERE moment IS NOT NULL GROUP BY ALL
