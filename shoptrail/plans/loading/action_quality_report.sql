-- uses: parsed_action
WITH flagged AS (
    SELECT *, user_id IN (SELECT user_id FROM user_info) AS listed,
           len(ordered_categories) < len(string_split(order_category_ids, ','))
           OR len(ordered_products) < len(string_split(order_product_ids, ','))
           OR len(paid_categories) < len(string_split(pay_category_ids, ','))
           OR len(paid_products) < len(string_split(pay_product_ids, ',')) AS bad_list
    FROM parsed_action
)
SELECT date, count(*) AS action_rows, count(*) - count(DISTINCT flagged) AS repeated_rows,
       count(*) FILTER (session_id IS NULL) AS no_session_rows, count(*) FILTER (moment IS NULL) AS bad_time_rows,
       count(moment) FILTER (date IS DISTINCT FROM moment::DATE::VARCHAR) AS misfiled_rows,
       count(*) FILTER (coalesce(user_id, 0) = 0) AS guest_rows,
       count(*) FILTER (user_id <> 0 AND NOT listed) AS unknown_user_rows, count(*) FILTER (bad_list) AS bad_list_rows
FROM flagged GROUP BY date
