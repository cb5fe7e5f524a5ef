SELECT row_number() OVER (ORDER BY user_id) AS row_position, *
FROM (SELECT DISTINCT * FROM user_info) QUALIFY row_position BETWEEN 98 AND 100
