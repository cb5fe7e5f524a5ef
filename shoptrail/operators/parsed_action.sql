-- Every action with its valid time, or null, and the ids of its four lists.
SELECT * EXCLUDE (ids),
       ids[1] AS ordered_categories, ids[2] AS ordered_products, ids[3] AS paid_categories, ids[4] AS paid_products
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d \d\d?:\d\d:\d\d') AND action_time >= '0001'
                THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS moment,
           [list_filter([try_cast(entry AS BIGINT) FOR entry IN string_split(list, ',')
                         IF regexp_full_match(entry, ' *[+-]?\d+ *')], lambda id: id IS NOT NULL)
            FOR list IN [order_category_ids, order_product_ids, pay_category_ids, pay_product_ids]] AS ids
    FROM user_visit_action
)
