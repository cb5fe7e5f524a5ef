-- uses: active_day
WITH members AS (SELECT user_id, min(active_on) AS cohort, count(*) OVER (PARTITION BY cohort) AS cohort_users
                 FROM active_day GROUP BY user_id)
SELECT cohort::VARCHAR AS cohort_day, (active_on - cohort)::INT AS day_offset, cohort_users,
       count(*) AS active_users, active_users / cohort_users AS retention
FROM active_day JOIN members USING (user_id) GROUP BY cohort, active_on, cohort_users
