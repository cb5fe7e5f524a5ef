SELECT click_category_id AS category_id, '2024-03-01' AS today, '2024-02-29' AS yesterday,
       count(*) FILTER (date = '2024-03-01') AS clicks_today, count(*) FILTER (date = '2024-02-29') AS clicks_yesterday,
       clicks_today - clicks_yesterday AS click_change, click_change / nullif(clicks_yesterday, 0) AS change_ratio
FROM user_visit_action WHERE click_category_id IS NOT NULL AND date IN ('2024-03-01', '2024-02-29')
GROUP BY click_category_id
