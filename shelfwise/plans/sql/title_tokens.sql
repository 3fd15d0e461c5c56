-- Every title as its lower-cased tokens.
SELECT asin, string_split(lower(coalesce(nullif(title, ''), 'unknown')), ' ') AS title_array
FROM products_processed
