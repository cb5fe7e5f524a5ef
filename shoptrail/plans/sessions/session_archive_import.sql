WITH pieces AS (
    SELECT record_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT record_id, string_split(coalesce(aggr_info, ''), '|') AS parts FROM session_archive)
), fields AS (
    SELECT record_id, place, string_split(rtrim(piece, '='), '=') AS halves,
           CASE WHEN len(halves) = 2 THEN halves[1] END AS field, halves[2] AS content,
           CASE WHEN regexp_full_match(content, ' *[+-]?\d+ *') THEN try_cast(content AS BIGINT) END AS number
    FROM pieces
)
SELECT record_id,
       first(content ORDER BY place) FILTER (field = 'sessionid') AS session_id,
       first(content ORDER BY place) FILTER (field = 'searchKeywords') AS search_keywords,
       first(content ORDER BY place) FILTER (field = 'clickCategoryIds') AS click_category_ids,
       first(number ORDER BY place) FILTER (field = 'visitLength') AS visit_length,
       first(number ORDER BY place) FILTER (field = 'stepLength') AS step_length,
       first(content ORDER BY place) FILTER (field = 'starttime') AS start_time,
       try_cast(first(number ORDER BY place) FILTER (field = 'age') AS INT) AS age,
       first(content ORDER BY place) FILTER (field = 'professional') AS professional,
       first(content ORDER BY place) FILTER (field = 'city') AS city,
       first(content ORDER BY place) FILTER (field = 'sex') AS sex
FROM fields GROUP BY record_id
