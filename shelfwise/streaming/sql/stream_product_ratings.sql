-- The rating features of every catalog id.
WITH ratings AS (
    SELECT asin, avg(overall) FILTER (isfinite(overall)) AS mean_rating, count(*) AS count_rating
    FROM reviews
    GROUP BY asin
)
SELECT asin, mean_rating, count_rating
FROM (SELECT DISTINCT asin FROM products WHERE asin IS NOT NULL)
LEFT JOIN ratings USING (asin)
