-- uses: parsed_action
SELECT session_id, coalesce(min(nullif(user_id, 0)), 0) AS user_id,
       min(moment)::VARCHAR AS start_time, max(moment)::VARCHAR AS end_time,
       coalesce(date_diff('second', min(moment), max(moment)), 0) AS visit_length, count(*) AS step_length,
       coalesce(string_agg(DISTINCT search_keyword, ',' ORDER BY search_keyword) FILTER (search_keyword <> ''), '')
           AS search_keywords,
       coalesce(array_to_string(list_sort(list_distinct(list(click_category_id))), ','), '') AS click_category_ids
FROM parsed_action WHERE session_id IS NOT NULL GROUP BY session_id
