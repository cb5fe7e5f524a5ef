-- uses: parsed_action
WITH usable AS (
    SELECT * FROM parsed_action WHERE session_id IS NOT NULL AND moment IS NOT NULL
), searches AS (
    SELECT session_id, moment, min(search_keyword) AS keyword FROM usable WHERE search_keyword <> '' GROUP BY ALL
)
SELECT coalesce(keyword, '') AS search_keyword, count(*) AS order_rows,
       sum(len(ordered_categories))::BIGINT AS ordered_items, count(DISTINCT session_id) AS session_count
FROM (SELECT * FROM usable WHERE order_category_ids IS NOT NULL) ASOF LEFT JOIN searches USING (session_id, moment)
GROUP BY keyword
