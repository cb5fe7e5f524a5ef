-- uses: parsed_action
WITH usable AS (SELECT * FROM parsed_action WHERE session_id IS NOT NULL AND moment IS NOT NULL)
SELECT o.session_id, o.moment::VARCHAR AS order_time, o.product_id, p.moment::VARCHAR AS paid_time,
       date_diff('second', o.moment, p.moment) AS delay_seconds
FROM (SELECT DISTINCT session_id, moment, unnest(ordered_products) AS product_id FROM usable) o
ASOF LEFT JOIN (SELECT DISTINCT session_id, moment, unnest(paid_products) AS product_id FROM usable) p
    ON p.session_id = o.session_id AND p.product_id = o.product_id AND o.moment <= p.moment
