-- uses: filtered_sessions
WITH hours AS (
    SELECT task_id, start_time[:10] AS start_day, replace(start_time[:13], ' ', '_') AS date_hour,
           count(*) AS hour_sessions
    FROM filtered_sessions WHERE start_time IS NOT NULL GROUP BY task_id, start_day, date_hour
), totals AS (
    SELECT task_id, date_hour, hour_sessions,
           (sum(hour_sessions) OVER (PARTITION BY task_id, start_day))::BIGINT AS day_sessions,
           count(DISTINCT start_day) OVER (PARTITION BY task_id) AS days
    FROM hours
)
SELECT *, 100 // days AS per_day, least(hour_sessions, floor(hour_sessions / day_sessions * per_day)::BIGINT) AS quota
FROM totals
