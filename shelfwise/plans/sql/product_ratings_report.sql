-- Summary statistics of the rating features.
WITH ratings AS (
    SELECT asin, avg(overall) FILTER (isfinite(overall)) AS mean_rating, count(*) AS count_rating
    FROM reviews
    GROUP BY asin
)
SELECT
    count(*) AS count_total,
    avg(mean_rating) AS mean_mean_rating,
    var_samp(mean_rating) AS variance_mean_rating,
    count(*) - count(mean_rating) AS num_nulls_mean_rating,
    avg(count_rating) AS mean_count_rating,
    var_samp(count_rating) AS variance_count_rating,
    count(*) - count(count_rating) AS num_nulls_count_rating
FROM products
LEFT JOIN ratings USING (asin)
