-- Related ids that the catalog lacks.
WITH lists AS (SELECT unnest(map_entries(related)) AS entry FROM products),
entries AS (SELECT entry.key AS relation, unnest(entry.value) AS related_id FROM lists)
SELECT
    related_id,
    count(*) AS mentions,
    list(DISTINCT relation ORDER BY relation) AS relations,
    regexp_matches(related_id, '[0-9]') AS has_digit
FROM entries
ANTI JOIN products ON asin = related_id
WHERE related_id IS NOT NULL
GROUP BY related_id
