-- uses: category_mention, upload_ingest
WITH uploaded AS (
    SELECT action_time[:10] AS action_day, kind, unnest(string_split(list, ',')) AS entry
    FROM (SELECT action_time, unnest(['click', 'order', 'pay']) AS kind,
                 unnest([click_category_id::VARCHAR, order_category_ids, pay_category_ids]) AS list
          FROM upload_ingest WHERE status = 'ok')
), both_sources AS (
    SELECT moment::DATE::VARCHAR AS action_day, category_id, clicked, ordered, paid, 0 AS from_upload
    FROM category_mention
    UNION ALL
    SELECT action_day, try_cast(entry AS BIGINT), (kind = 'click')::INT, (kind = 'order')::INT, (kind = 'pay')::INT, 1
    FROM uploaded WHERE regexp_full_match(entry, ' *[+-]?\d+ *')
)
SELECT action_day, category_id, sum(clicked)::BIGINT AS click_count, sum(ordered)::BIGINT AS order_count,
       sum(paid)::BIGINT AS pay_count, sum(from_upload)::BIGINT AS uploaded_count
FROM both_sources WHERE action_day IS NOT NULL AND category_id IS NOT NULL GROUP BY action_day, category_id
