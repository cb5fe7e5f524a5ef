SELECT user_id, username, name, age, professional, city, sex, change_id AS last_change_id
FROM (SELECT * FROM user_info_change UNION ALL BY NAME SELECT * FROM user_info)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND op IS DISTINCT FROM 'delete'
