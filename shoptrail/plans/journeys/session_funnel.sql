-- uses: parsed_action
WITH searching AS (
    SELECT *, min(moment) OVER visit AS started, min(moment) FILTER (search_keyword <> '') OVER visit AS searched
    FROM parsed_action WHERE session_id IS NOT NULL AND moment IS NOT NULL WINDOW visit AS (PARTITION BY session_id)
), clicking AS (
    SELECT *, min(moment) FILTER (click_category_id IS NOT NULL AND moment >= searched)
              OVER (PARTITION BY session_id) AS clicked
    FROM searching
), ordering AS (
    SELECT *, min(moment) FILTER (order_category_ids IS NOT NULL AND moment >= clicked)
              OVER (PARTITION BY session_id) AS ordered
    FROM clicking
), sessions AS (
    SELECT started, searched, clicked, ordered,
           min(moment) FILTER (pay_category_ids IS NOT NULL AND moment >= ordered) AS paid
    FROM ordering GROUP BY session_id, started, searched, clicked, ordered
)
SELECT started::DATE::VARCHAR AS start_day, count(*) AS session_count,
       count(searched) AS searched, count(clicked) AS clicked, count(ordered) AS ordered, count(paid) AS paid
FROM sessions GROUP BY start_day
