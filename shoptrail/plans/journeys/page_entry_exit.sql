-- uses: page_view
SELECT page_id, count(*) AS view_count, count(DISTINCT session_id) AS session_count,
       count(*) FILTER (previous_page IS NULL) AS entry_count, count(*) FILTER (next_page IS NULL) AS exit_count,
       count(*) FILTER (previous_page IS NULL AND next_page IS NULL) AS bounce_count,
       bounce_count / nullif(entry_count, 0) AS bounce_rate
FROM page_view GROUP BY page_id
