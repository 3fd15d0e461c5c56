-- The rating features of every catalog row.
WITH ratings AS (
    SELECT asin, avg(overall) FILTER (isfinite(overall)) AS mean_rating, count(*) AS count_rating
    FROM reviews
    GROUP BY asin
)
SELECT asin, mean_rating, count_rating
FROM products
LEFT JOIN ratings USING (asin)
