-- uses: parsed_action
SELECT element_value, try_cast(element_value::HUGEINT * 3 AS BIGINT) AS scaled_value
FROM (SELECT unnest(ordered_categories) AS element_value FROM parsed_action) WHERE scaled_value > 10
