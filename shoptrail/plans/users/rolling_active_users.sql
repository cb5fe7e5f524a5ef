-- uses: active_day
SELECT reported::VARCHAR AS action_day, count(*) FILTER (active_on = reported) AS day_users,
       count(DISTINCT user_id) AS week_users, day_users / week_users AS stickiness
FROM (SELECT DISTINCT active_on AS reported FROM active_day)
JOIN active_day ON active_on BETWEEN reported - 6 AND reported
GROUP BY reported
