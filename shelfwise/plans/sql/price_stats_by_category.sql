-- Statistics of the finite prices per top-level category.
SELECT
    nullif(categories[1][1], '') AS category,
    count(*) AS product_count,
    count(price) AS priced_rows,
    avg(price) AS mean_price,
    stddev_samp(price) AS std_price,
    min(price) AS min_price,
    quantile_cont(price, 0.25) AS p25,
    quantile_cont(price, 0.5) AS p50,
    quantile_cont(price, 0.75) AS p75,
    max(price) AS max_price
FROM (SELECT categories, CASE WHEN isfinite(price) THEN price END AS price FROM products)
GROUP BY category
