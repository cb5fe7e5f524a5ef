-- uses: upload_elements
SELECT upload_id, len(elements)::INT AS element_count, elements[1] ->> 'session_id' AS session_id,
       elements[1] ->> 'action_time' AS action_time, elements[1] ->> 'search_keyword' AS search_keyword
FROM upload_elements
