-- What the rows of each top-level category lack.
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM products),
lists AS (SELECT row_id, unnest(map_values(related)) AS ids FROM numbered),
dangling AS (
    SELECT row_id
    FROM (SELECT row_id, unnest(ids) AS asin FROM lists)
    ANTI JOIN products USING (asin)
    WHERE asin IS NOT NULL
)
SELECT
    nullif(categories[1][1], '') AS category,
    count(*) AS product_count,
    count(*) FILTER (coalesce(title, '') = '') AS missing_title,
    count(*) FILTER (coalesce(brand, '') = '') AS missing_brand,
    count(*) FILTER (price IS NULL OR NOT isfinite(price)) AS missing_price,
    count(asin) FILTER (asin NOT IN (SELECT asin FROM reviews WHERE asin IS NOT NULL)) AS unreviewed,
    count(*) FILTER (row_id IN (SELECT row_id FROM dangling)) AS with_dangling
FROM numbered
GROUP BY category
