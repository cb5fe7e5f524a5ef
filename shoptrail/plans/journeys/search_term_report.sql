WITH searches AS (
    SELECT session_id, lower(trim(regexp_replace(search_keyword, '[ \t]+', ' ', 'g'), ' ')) AS term,
           session_id IN (SELECT session_id FROM user_visit_action WHERE order_category_ids IS NOT NULL) AS ordered
    FROM user_visit_action
)
SELECT term, count(*) AS search_count, count(DISTINCT session_id) AS session_count,
       count(DISTINCT session_id) FILTER (ordered) AS ordering_sessions
FROM searches WHERE term <> '' GROUP BY term
