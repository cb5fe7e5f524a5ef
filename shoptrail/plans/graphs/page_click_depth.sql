-- uses: page_view
WITH RECURSIVE links AS (
    SELECT DISTINCT page_id, next_page FROM page_view
), tree (page_id, depth, parent_page) USING KEY (page_id) AS (
    (SELECT page_id, 0, NULL::BIGINT FROM page_view WHERE place = 1
     GROUP BY page_id ORDER BY count(*) DESC, page_id LIMIT 1)
    UNION ALL
    SELECT next_page, min(depth) + 1, min(page_id)
    FROM tree JOIN links USING (page_id)
    WHERE next_page NOT IN (SELECT page_id FROM recurring.tree) GROUP BY next_page
)
SELECT page_id, depth, parent_page FROM (SELECT DISTINCT page_id FROM links) LEFT JOIN tree USING (page_id)
