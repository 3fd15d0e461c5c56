-- The range and the reception of every brand.
WITH ranges AS (
    SELECT brand, count(*) AS product_rows, avg(price) FILTER (isfinite(price)) AS mean_price
    FROM products
    WHERE brand <> ''
    GROUP BY brand
),
brand_reviews AS (SELECT * FROM (SELECT DISTINCT brand, asin FROM products) JOIN reviews USING (asin))
SELECT
    brand,
    product_rows,
    mean_price,
    count(asin) AS review_rows,
    count(DISTINCT reviewer_id) AS reviewers,
    avg(overall) FILTER (isfinite(overall)) AS mean_rating
FROM ranges
LEFT JOIN brand_reviews USING (brand)
GROUP BY ALL
