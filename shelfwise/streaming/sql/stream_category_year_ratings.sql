-- Review counts and mean ratings per top-level category and year.
WITH listed AS (SELECT DISTINCT asin, nullif(categories[1][1], '') AS category FROM products)
SELECT
    category,
    CASE WHEN unix_review_time BETWEEN -62135596800 AND 253402300799
        THEN year(make_timestamp(unix_review_time * 1000000))::INTEGER END AS review_year,
    count(*) AS review_rows,
    avg(overall) FILTER (isfinite(overall)) AS mean_rating
FROM reviews
JOIN listed USING (asin)
GROUP BY category, review_year
