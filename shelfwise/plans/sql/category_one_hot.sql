-- The index and one-hot vector of every row with a category.
WITH dictionary AS (
    SELECT
        category,
        (row_number() OVER (ORDER BY count(*) DESC, category) - 1)::INTEGER AS category_index,
        count(*) AS product_count
    FROM products_processed
    WHERE category IS NOT NULL
    GROUP BY category
),
vectors AS (
    SELECT *, list_transform(range(size), lambda place: (place = category_index)::DOUBLE) AS category_one_hot
    FROM (SELECT *, count(*) OVER () AS size FROM dictionary)
)
SELECT asin, category, category_index, category_one_hot
FROM products_processed
JOIN vectors USING (category)
