-- Catalog rows per top-level category.
SELECT nullif(categories[1][1], '') AS category, count(*) AS product_count
FROM products
WHERE categories IS NOT NULL
GROUP BY category
