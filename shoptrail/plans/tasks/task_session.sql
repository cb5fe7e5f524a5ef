-- uses: task_action
-- Every session in a task's range, with how far it gets through the task's filters.
WITH sessions AS (
    SELECT task_id, session_id, coalesce(min(nullif(user_id, 0)), 0) AS user_id, min(moment) AS started,
           coalesce(date_diff('second', min(moment), max(moment)), 0) AS visit_length, count(*) AS step_length,
           list(DISTINCT nullif(search_keyword, '')) AS searched, list(DISTINCT click_category_id::VARCHAR) AS clicked
    FROM task_action WHERE session_id IS NOT NULL GROUP BY task_id, session_id
)
SELECT s.*,
       u.user_id IS NOT NULL AS has_user,
       has_user AND (start_age IS NULL OR age IS NULL OR age BETWEEN start_age AND end_age) AS past_age,
       past_age AND (professionals IS NULL
                     OR list_contains(string_split(professionals, ','), nullif(professional, ''))) AS past_professional,
       past_professional AND (cities IS NULL OR list_contains(string_split(cities, ','), nullif(city, '')))
           AS past_city,
       past_city AND (t.sex IS NULL OR t.sex = u.sex) AS past_sex,
       past_sex AND (keywords IS NULL OR list_has_any(string_split(keywords, ','), searched)) AS past_keywords,
       past_keywords AND (category_ids IS NULL OR list_has_any(string_split(category_ids, ','), clicked)) AS passes
FROM sessions s
JOIN task_params t USING (task_id)
LEFT JOIN (SELECT DISTINCT * FROM user_info) u ON s.user_id = u.user_id
