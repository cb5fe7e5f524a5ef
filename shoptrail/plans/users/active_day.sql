-- uses: parsed_action
-- Each signed-in user's days with an action.
SELECT DISTINCT user_id, moment::DATE AS active_on FROM parsed_action WHERE user_id <> 0 AND moment IS NOT NULL
