-- uses: upload_elements
WITH texts AS (
    SELECT upload_id, element_index,
           unnest(from_json(element, '{"date": "text", "user_id": "text", "session_id": "text", "page_id": "text",
               "action_time": "text", "search_keyword": "text", "click_category_id": "text", "click_product_id": "text",
               "order_category_ids": "text", "order_product_ids": "text", "pay_category_ids": "text",
               "pay_product_ids": "text"}'))
    FROM (SELECT upload_id, (generate_subscripts(elements, 1) - 1)::INT AS element_index, unnest(elements) AS element
          FROM upload_elements)
), checked AS (
    SELECT upload_id, element_index,
           CASE WHEN session_id IS NULL THEN 'no_session'
                WHEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NULL OR action_time < '0001'
                     OR NOT regexp_full_match(action_time, '\d{4}-\d\d-\d\d \d\d?:\d\d:\d\d') THEN 'bad_time'
                WHEN list_bool_or([NOT regexp_full_match(id, ' *[+-]?\d+ *') OR try_cast(id AS BIGINT) IS NULL
                                   FOR id IN [user_id, page_id, click_category_id, click_product_id]
                                   IF id IS NOT NULL]) THEN 'bad_id'
                ELSE 'ok' END AS status,
           * EXCLUDE (upload_id, element_index)
    FROM texts
)
SELECT * REPLACE (try_cast(user_id AS BIGINT) AS user_id, try_cast(page_id AS BIGINT) AS page_id,
                  try_cast(click_category_id AS BIGINT) AS click_category_id,
                  try_cast(click_product_id AS BIGINT) AS click_product_id)
FROM checked WHERE status = 'ok'
UNION ALL BY NAME
SELECT upload_id, element_index, status FROM checked WHERE status <> 'ok'
UNION ALL BY NAME
SELECT upload_id, -1 AS element_index, 'bad_payload' AS status FROM upload_elements WHERE elements IS NULL
