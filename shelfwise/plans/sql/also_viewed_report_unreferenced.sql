-- Also-viewed prices per listing id, where rows that nobody lists join the null id.
WITH entries AS (SELECT asin AS lister, unnest(related['also_viewed']) AS listed FROM products),
pairs AS (SELECT lister, listed, price FROM entries RIGHT JOIN products ON listed = asin),
means AS (SELECT avg(price) FILTER (isfinite(price)) AS mean_price FROM pairs GROUP BY lister)
SELECT
    (SELECT count(*) FROM products) AS count_total,
    (SELECT count(*) FROM pairs WHERE listed IS NULL) AS unreferenced_rows,
    avg(mean_price) AS mean_mean_price_also_viewed,
    var_samp(mean_price) AS variance_mean_price_also_viewed,
    (SELECT count(*) FROM products) - count(mean_price) AS num_nulls_mean_price_also_viewed
FROM means
