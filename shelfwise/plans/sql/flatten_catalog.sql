-- The first category and the first sales rank of every catalog row.
SELECT
    asin,
    nullif(categories[1][1], '') AS category,
    nullif(map_keys(sales_rank)[1], '') AS best_sales_category,
    map_values(sales_rank)[1] AS best_sales_rank
FROM products
