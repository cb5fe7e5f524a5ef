-- uses: parsed_action
WITH lists AS (
    SELECT unnest(['order_category_ids', 'order_product_ids', 'pay_category_ids', 'pay_product_ids']) AS list_column,
           unnest([order_category_ids, order_product_ids, pay_category_ids, pay_product_ids]) AS raw_list,
           unnest([ordered_categories, ordered_products, paid_categories, paid_products]) AS ids
    FROM parsed_action
)
SELECT list_column, raw_list, count(*) AS action_rows,
       regexp_replace(regexp_replace(raw_list, '^,', ''), ',$', '') AS trimmed_list,
       coalesce(array_to_string(ids, ','), '') AS clean_list, len(ids)::INT AS id_count
FROM lists WHERE raw_list IS NOT NULL GROUP BY list_column, raw_list, ids
