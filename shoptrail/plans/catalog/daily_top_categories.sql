-- uses: category_mention
WITH ranked AS (
    SELECT moment::DATE AS happened, category_id,
           sum(clicked)::BIGINT AS click_count, sum(ordered)::BIGINT AS order_count, sum(paid)::BIGINT AS pay_count,
           row_number() OVER (PARTITION BY happened
                              ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INT
                                  AS category_rank
    FROM category_mention WHERE moment IS NOT NULL GROUP BY happened, category_id
)
SELECT today.happened::VARCHAR AS action_day, today.* EXCLUDE (happened), yesterday.category_rank AS previous_rank
FROM ranked today
LEFT JOIN ranked yesterday ON yesterday.category_id = today.category_id AND yesterday.happened = today.happened - 1
WHERE today.category_rank <= 10
