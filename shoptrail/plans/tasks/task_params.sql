WITH documents AS (
    SELECT task_id, task_name,
           coalesce(try_cast(task_param AS JSON), try_cast(replace(task_param, '''', '"') AS JSON)) AS document
    FROM analysis_task
), texts AS (
    SELECT task_id, task_name, coalesce(json_type(document) = 'OBJECT', false) AS is_object,
           nullif(document ->> 'startDate', '') AS start_date, nullif(document ->> 'endDate', '') AS end_date,
           nullif(document ->> 'startAge', '') AS low, nullif(document ->> 'endAge', '') AS high,
           nullif(document ->> 'professionals', '') AS professionals, nullif(document ->> 'cities', '') AS cities,
           nullif(document ->> 'sex', '') AS sex, nullif(document ->> 'keywords', '') AS keywords,
           nullif(document ->> 'categoryIds', '') AS category_ids
    FROM documents
), checked AS (
    SELECT *,
           CASE WHEN high IS NOT NULL AND regexp_full_match(low, ' *[+-]?\d+ *') THEN try_cast(low AS INT) END
               AS start_age,
           CASE WHEN low IS NOT NULL AND regexp_full_match(high, ' *[+-]?\d+ *') THEN try_cast(high AS INT) END
               AS end_age,
           is_object AND (low IS NULL OR high IS NULL OR (start_age IS NOT NULL AND end_age IS NOT NULL)) AS runnable
    FROM texts
)
SELECT task_id, task_name, runnable, start_date, end_date, start_age, end_age,
       professionals, cities, sex, keywords, category_ids
FROM checked WHERE runnable
UNION ALL BY NAME
SELECT task_id, task_name, runnable FROM checked WHERE NOT runnable
