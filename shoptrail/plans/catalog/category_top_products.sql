-- uses: parsed_action
WITH clicks AS (
    SELECT click_category_id AS category_id, click_product_id AS product_id, count(*) AS click_count
    FROM user_visit_action WHERE click_category_id IS NOT NULL AND click_product_id IS NOT NULL GROUP BY ALL
), ordered AS (
    SELECT product_id, count(*) AS times FROM (SELECT unnest(ordered_products) AS product_id FROM parsed_action)
    GROUP BY ALL
), paid AS (
    SELECT product_id, count(*) AS times FROM (SELECT unnest(paid_products) AS product_id FROM parsed_action)
    GROUP BY ALL
)
SELECT clicks.*, coalesce(ordered.times, 0) AS order_count, coalesce(paid.times, 0) AS pay_count,
       row_number() OVER (PARTITION BY category_id
                          ORDER BY click_count DESC, order_count DESC, pay_count DESC, product_id)::INT AS product_rank
FROM clicks LEFT JOIN ordered USING (product_id) LEFT JOIN paid USING (product_id)
QUALIFY product_rank <= 10
