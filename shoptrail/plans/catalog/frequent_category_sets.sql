-- Each frequent set, with the sessions that contain it, is grown by one larger category at a time.
WITH RECURSIVE clicked AS (
    SELECT DISTINCT session_id, click_category_id AS category_id
    FROM user_visit_action WHERE session_id IS NOT NULL AND click_category_id IS NOT NULL
), total AS (
    SELECT count(DISTINCT session_id) AS sessions, greatest(5, ceil(sessions / 500)) AS threshold FROM clicked
), contained (session_id, items) AS (
    SELECT DISTINCT session_id, []::BIGINT[] FROM clicked
    UNION ALL
    SELECT session_id, list_append(items, category_id)
    FROM contained JOIN clicked USING (session_id)
    WHERE len(items) = 0 OR category_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, category_id) >= (SELECT threshold FROM total)
)
SELECT array_to_string(items, ',') AS category_ids, len(items)::INT AS set_size, count(*) AS session_count,
       count(*) / (SELECT sessions FROM total) AS support
FROM contained WHERE len(items) > 0 GROUP BY items
