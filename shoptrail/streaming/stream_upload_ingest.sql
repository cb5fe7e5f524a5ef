-- uses: upload_ingest
SELECT received_at::DATE::VARCHAR AS received_day, status, count(*) AS row_count,
       count(DISTINCT upload_id) AS upload_count
FROM upload_ingest JOIN upload_elements USING (upload_id) GROUP BY ALL
