-- uses: category_mention
SELECT category_id, sum(clicked)::BIGINT AS click_count, sum(ordered)::BIGINT AS order_count,
       sum(paid)::BIGINT AS pay_count,
       row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS category_rank
FROM category_mention GROUP BY category_id
