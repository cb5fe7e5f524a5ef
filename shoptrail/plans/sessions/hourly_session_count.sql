-- uses: session_rollup
SELECT replace(start_time[:13], ' ', '_') AS date_hour, start_time[:10] AS start_day, count(*) AS hour_sessions,
       (sum(count(*)) OVER (PARTITION BY start_day))::BIGINT AS day_sessions, hour_sessions / day_sessions AS day_share
FROM session_rollup WHERE start_time IS NOT NULL GROUP BY date_hour, start_day
