-- uses: parsed_action
-- The page views of each session, numbered in order.
SELECT session_id, page_id, moment, row_number() OVER in_order AS place,
       lag(page_id) OVER in_order AS previous_page, lead(page_id) OVER in_order AS next_page,
       lead(moment) OVER in_order AS next_moment
FROM parsed_action WHERE session_id IS NOT NULL AND page_id IS NOT NULL AND moment IS NOT NULL
WINDOW in_order AS (PARTITION BY session_id ORDER BY moment, page_id)
