-- The tokens that occur at least 100 times.
SELECT word, count(*) AS occurrences
FROM (
    SELECT unnest(string_split(lower(coalesce(nullif(title, ''), 'unknown')), ' ')) AS word
    FROM products_processed
)
GROUP BY word
HAVING count(*) >= 100
