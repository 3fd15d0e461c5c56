WITH flat AS (
    SELECT
        asin,
        map_values(sales_rank)[1] AS best_sales_rank,
        CASE WHEN isfinite(price) THEN price END AS price,
        nullif(categories[1][1], '') AS category,
        nullif(brand, '') AS brand
    FROM products
),
places AS (
    SELECT block, name, (3 + row_number() OVER (ORDER BY block, count(*) DESC, name))::INTEGER AS place
    FROM (SELECT 1 AS block, category AS name FROM flat UNION ALL SELECT 2, brand FROM flat)
    WHERE name IS NOT NULL
    GROUP BY block, name
),
ratings AS (
    SELECT asin, avg(overall) FILTER (isfinite(overall)) AS mean_rating, count(*) AS count_rating
    FROM reviews GROUP BY asin
)
SELECT
    asin,
    (SELECT 4 + count(*) FROM places)::INTEGER AS vector_size,
    [place FOR place IN [0, 1, 2, 3, categories.place, brands.place] IF place IS NOT NULL] AS vector_indices,
    [
        coalesce(mean_rating, 0),
        coalesce(count_rating, 0),
        coalesce(best_sales_rank, 0),
        coalesce(price, (SELECT quantile_disc(price, 0.5) FROM flat), 0),
        1,
        1
    ][:len(vector_indices)] AS vector_values
FROM flat
LEFT JOIN ratings USING (asin)
LEFT JOIN places AS categories ON categories.block = 1 AND categories.name = category
LEFT JOIN places AS brands ON brands.block = 2 AND brands.name = brand
