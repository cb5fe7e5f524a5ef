-- uses: parsed_action
WITH baskets AS (SELECT list_distinct(ordered_products) AS items FROM parsed_action WHERE order_product_ids IS NOT NULL)
SELECT product_id, partner_id, count(*) AS basket_count,
       row_number() OVER (PARTITION BY product_id ORDER BY basket_count DESC, partner_id)::INT AS partner_rank
FROM (SELECT product_id, unnest(items) AS partner_id FROM (SELECT unnest(items) AS product_id, items FROM baskets))
WHERE product_id <> partner_id GROUP BY product_id, partner_id QUALIFY partner_rank <= 10
