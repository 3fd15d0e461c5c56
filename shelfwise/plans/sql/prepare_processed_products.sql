-- The catalog rows that have a category, flat and with titles filled in.
SELECT asin, coalesce(nullif(title, ''), 'unknown') AS title, categories[1][1] AS category
FROM products
WHERE categories[1][1] <> ''
