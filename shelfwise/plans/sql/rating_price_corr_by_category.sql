-- The correlation of rating and price per top-level category.
SELECT
    nullif(categories[1][1], '') AS category,
    count(*) AS pairs,
    avg(overall) AS mean_rating,
    avg(price) AS mean_price,
    CASE WHEN min(overall) < max(overall) AND min(price) < max(price) THEN corr(overall, price) END AS correlation
FROM reviews
JOIN products USING (asin)
WHERE isfinite(overall) AND isfinite(price)
GROUP BY category
