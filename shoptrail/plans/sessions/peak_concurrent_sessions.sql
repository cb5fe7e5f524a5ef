-- uses: session_rollup
WITH hours AS (
    SELECT DISTINCT date_trunc('hour', moment) AS hour_start
    FROM parsed_action WHERE session_id IS NOT NULL AND moment IS NOT NULL
), changes AS (
    SELECT start_time::TIMESTAMP AS moment, 1 AS change FROM session_rollup WHERE start_time IS NOT NULL
    UNION ALL
    SELECT end_time::TIMESTAMP + INTERVAL 1 SECOND, -1 FROM session_rollup WHERE start_time IS NOT NULL
    UNION ALL
    SELECT hour_start, 0 FROM hours
), levels AS (
    SELECT moment, date_trunc('hour', moment) AS hour_start, sum(change) OVER (ORDER BY moment) AS open_sessions
    FROM changes
)
SELECT strftime(hour_start, '%Y-%m-%d_%H') AS date_hour, max(open_sessions)::BIGINT AS peak_sessions,
       first(moment ORDER BY open_sessions DESC, moment)::VARCHAR AS peak_time
FROM levels JOIN hours USING (hour_start) GROUP BY hour_start
