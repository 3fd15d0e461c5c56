-- Ids with several catalog rows.
SELECT
    asin,
    count(*) AS product_rows,
    count(DISTINCT title) AS distinct_titles,
    count(DISTINCT price) FILTER (isfinite(price)) AS distinct_prices,
    (SELECT count(*) FROM reviews WHERE reviews.asin = products.asin) AS review_rows
FROM products
WHERE asin IS NOT NULL
GROUP BY asin
HAVING count(*) > 1
