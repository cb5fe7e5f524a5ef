-- uses: parsed_action
WITH searches AS (
    SELECT session_id, search_keyword, lead(search_keyword) OVER in_order AS next_keyword,
           date_diff('second', moment, lead(moment) OVER in_order) AS pause
    FROM parsed_action WHERE session_id IS NOT NULL AND moment IS NOT NULL AND search_keyword <> ''
    WINDOW in_order AS (PARTITION BY session_id ORDER BY moment, search_keyword)
)
SELECT search_keyword, next_keyword, count(DISTINCT session_id) AS session_count,
       row_number() OVER (PARTITION BY search_keyword ORDER BY session_count DESC, next_keyword)::INT AS refinement_rank
FROM searches WHERE search_keyword <> next_keyword AND pause <= 300
GROUP BY search_keyword, next_keyword QUALIFY refinement_rank <= 10
