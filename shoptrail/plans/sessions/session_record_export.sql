-- uses: session_with_user
SELECT session_id,
       concat('sessionid=', session_id, '|searchKeywords=', search_keywords, '|clickCategoryIds=', click_category_ids,
              '|visitLength=', visit_length, '|stepLength=', step_length, '|starttime=', coalesce(start_time, 'null'),
              '|age=', coalesce(age::VARCHAR, 'null'), '|professional=', coalesce(professional, 'null'),
              '|city=', coalesce(city, 'null'), '|sex=', coalesce(sex, 'null')) AS aggr_info
FROM session_with_user
