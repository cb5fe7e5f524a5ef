WITH clocks AS (
    SELECT DISTINCT upload_id, date_trunc('second', received_at) AS received,
           CASE WHEN regexp_full_match(sent_time, '\d{4}-\d\d-\d\d \d\d?:\d\d:\d\d') AND sent_time >= '0001'
                THEN try_strptime(sent_time, '%Y-%m-%d %H:%M:%S') END AS sent
    FROM action_upload
)
SELECT upload_id, received::VARCHAR AS received_time, sent IS NOT NULL AS sent_valid,
       coalesce(date_diff('second', received, sent), 0) AS offset_seconds,
       coalesce(sent > received, false) AS sent_after
FROM clocks
