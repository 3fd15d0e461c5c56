-- The nested catalog indexed by the processed catalog's dictionary.
WITH dictionary AS (
    SELECT
        category,
        (row_number() OVER (ORDER BY count(*) DESC, category) - 1)::INTEGER AS category_index,
        count(*) AS product_count
    FROM products_processed
    WHERE category IS NOT NULL
    GROUP BY category
)
SELECT
    asin,
    category,
    CASE WHEN category IS NULL THEN 'missing' WHEN category_index IS NULL THEN 'unseen' ELSE 'known' END
        AS status,
    coalesce(category_index, (SELECT count(*) FROM dictionary))::INTEGER AS category_index
FROM (SELECT asin, nullif(categories[1][1], '') AS category FROM products)
LEFT JOIN dictionary USING (category)
