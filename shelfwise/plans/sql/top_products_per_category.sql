-- The ten most reviewed products of each top-level category.
WITH listed AS (SELECT DISTINCT asin, nullif(categories[1][1], '') AS category FROM products),
ratings AS (
    SELECT asin, avg(overall) FILTER (isfinite(overall)) AS mean_rating, count(*) AS count_rating
    FROM reviews
    GROUP BY asin
)
SELECT
    category,
    row_number() OVER (PARTITION BY category ORDER BY count_rating DESC, asin)::INTEGER AS place,
    asin,
    count_rating,
    mean_rating
FROM listed
JOIN ratings USING (asin)
WHERE category IS NOT NULL
QUALIFY place <= 10
