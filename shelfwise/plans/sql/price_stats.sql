-- Statistics of the finite prices.
SELECT
    count(*) AS priced_rows,
    avg(price) AS mean_price,
    stddev_samp(price) AS std_price,
    median(price) AS median_price,
    min(price) AS min_price,
    max(price) AS max_price
FROM products
WHERE isfinite(price)
