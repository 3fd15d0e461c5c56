-- Catalog ids without a review.
SELECT asin, count(*) AS product_rows
FROM products
ANTI JOIN reviews USING (asin)
WHERE asin IS NOT NULL
GROUP BY asin
