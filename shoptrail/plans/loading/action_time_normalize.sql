-- uses: parsed_action
SELECT action_time, count(*) AS action_rows, moment IS NOT NULL AS is_valid, moment::VARCHAR AS standard_time,
       moment::DATE::VARCHAR AS action_day, strftime(moment, '%Y-%m-%d_%H') AS date_hour,
       (moment::DATE - 1)::VARCHAR AS previous_day
FROM parsed_action WHERE action_time IS NOT NULL GROUP BY action_time, moment
