-- uses: parsed_action
-- One row each time an action clicks, orders or pays for a category.
SELECT date, session_id, moment, click_category_id AS category_id, 1 AS clicked, 0 AS ordered, 0 AS paid
FROM parsed_action WHERE click_category_id IS NOT NULL
UNION ALL
SELECT date, session_id, moment, unnest(ordered_categories), 0, 1, 0 FROM parsed_action
UNION ALL
SELECT date, session_id, moment, unnest(paid_categories), 0, 0, 1 FROM parsed_action
