-- uses: page_view
WITH walks AS (
    SELECT session_id, page_id AS page_1, lead(page_id) OVER stops AS page_2, lead(page_id, 2) OVER stops AS page_3
    FROM page_view WHERE page_id IS DISTINCT FROM previous_page
    WINDOW stops AS (PARTITION BY session_id ORDER BY place)
)
SELECT page_1, page_2, page_3, count(DISTINCT session_id) AS session_count, count(*) AS walk_count,
       row_number() OVER (ORDER BY session_count DESC, walk_count DESC, page_1, page_2, page_3)::INT AS path_rank
FROM walks WHERE page_3 IS NOT NULL GROUP BY page_1, page_2, page_3 QUALIFY path_rank <= 100
