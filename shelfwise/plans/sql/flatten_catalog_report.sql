-- Summary statistics of the flattened columns.
WITH flat AS (
    SELECT
        asin,
        nullif(categories[1][1], '') AS category,
        nullif(map_keys(sales_rank)[1], '') AS best_sales_category,
        map_values(sales_rank)[1] AS best_sales_rank
    FROM products
)
SELECT
    count(*) AS count_total,
    avg(best_sales_rank) AS mean_best_sales_rank,
    var_samp(best_sales_rank) AS variance_best_sales_rank,
    count(*) - count(category) AS num_nulls_category,
    count(DISTINCT category) AS count_distinct_category,
    count(*) - count(best_sales_category) AS num_nulls_best_sales_category,
    count(DISTINCT best_sales_category) AS count_distinct_best_sales_category
FROM flat
