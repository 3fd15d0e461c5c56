-- How often every catalog id is listed as also viewed.
WITH entries AS (SELECT asin AS lister, unnest(related['also_viewed']) AS listed FROM products)
SELECT asin, count(listed) AS mentions, count(DISTINCT lister) AS listing_products
FROM (SELECT DISTINCT asin FROM products WHERE asin IS NOT NULL)
LEFT JOIN entries ON listed = asin
GROUP BY asin
