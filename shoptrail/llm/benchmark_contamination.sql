WITH texts AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT DISTINCT item_id, width, words[start : start + width - 1] AS passage
    FROM (SELECT *, least(len(words), 10) AS width FROM texts WHERE doc_id IS NULL AND len(words) > 0),
         unnest(range(1, len(words) - width + 2)) AS starts(start)
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest(list_transform(range(1, len(words) - width + 2), lambda i: words[i : i + width - 1])) AS passage
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT *, unnest(range(start, start + width)) AS word FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
