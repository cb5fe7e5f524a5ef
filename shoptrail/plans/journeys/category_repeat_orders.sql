-- uses: parsed_action
WITH order_days AS (
    SELECT DISTINCT unnest(ordered_categories) AS category_id, user_id, moment::DATE AS ordered_on
    FROM parsed_action WHERE user_id <> 0 AND moment IS NOT NULL
), waits AS (
    SELECT *, ordered_on - lag(ordered_on) OVER (PARTITION BY category_id, user_id ORDER BY ordered_on) AS waited
    FROM order_days
)
SELECT category_id, count(DISTINCT user_id) AS buyers, count(DISTINCT user_id) FILTER (waited > 0) AS repeat_buyers,
       repeat_buyers / buyers AS repeat_rate, avg(waited) AS mean_days_between
FROM waits GROUP BY category_id
