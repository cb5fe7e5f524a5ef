WITH events AS (
    SELECT *, CASE WHEN op IS DISTINCT FROM 'delete' THEN (username, name, age, professional, city, sex) END AS state
    FROM (SELECT * FROM user_info_change UNION ALL BY NAME SELECT * FROM user_info)
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    FROM events QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
)
SELECT user_id, count(state) OVER in_order AS version, date_trunc('second', changed_at)::VARCHAR AS valid_from,
       date_trunc('second', lead(changed_at) OVER in_order)::VARCHAR AS valid_to,
       change_id, username, name, age, professional, city, sex
FROM turns
WINDOW in_order AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
QUALIFY state IS NOT NULL
