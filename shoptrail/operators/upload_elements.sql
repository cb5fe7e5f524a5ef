-- Every upload once, with its payload's objects, or null if the payload is no array of objects.
SELECT upload_id, received_at,
       CASE WHEN len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0
            THEN items END AS elements
FROM (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS items
    FROM (SELECT DISTINCT upload_id, received_at, try_cast(payload AS JSON) AS document FROM action_upload)
)
