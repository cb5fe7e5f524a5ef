-- uses: parsed_action
WITH searches AS (
    SELECT (time_bucket(INTERVAL 15 MINUTE, moment) - to_minutes(unnest([0, 15, 30, 45])))::VARCHAR AS window_start,
           search_keyword
    FROM parsed_action WHERE search_keyword <> '' AND moment IS NOT NULL
)
SELECT window_start, search_keyword, count(*) AS search_count,
       row_number() OVER (PARTITION BY window_start ORDER BY search_count DESC, search_keyword)::INT AS keyword_rank
FROM searches GROUP BY window_start, search_keyword QUALIFY keyword_rank <= 10
