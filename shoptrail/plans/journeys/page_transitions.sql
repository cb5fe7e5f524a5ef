-- uses: page_view
SELECT page_id AS from_page, next_page AS to_page, count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY page_id) AS move_share,
       avg(date_diff('second', moment, next_moment)) AS mean_seconds
FROM page_view WHERE next_page IS NOT NULL GROUP BY page_id, next_page
