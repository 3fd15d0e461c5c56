-- The categories numbered by falling frequency.
WITH dictionary AS (
    SELECT
        category,
        (row_number() OVER (ORDER BY count(*) DESC, category) - 1)::INTEGER AS category_index,
        count(*) AS product_count
    FROM products_processed
    WHERE category IS NOT NULL
    GROUP BY category
)
SELECT *, product_count / sum(product_count) OVER () AS share
FROM dictionary
