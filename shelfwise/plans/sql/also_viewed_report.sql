-- Summary statistics of the also-viewed features.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *, related['also_viewed'] AS ids FROM products
),
listed_prices AS (
    SELECT row_id, avg(price) FILTER (isfinite(price)) AS mean_price_also_viewed
    FROM (SELECT row_id, unnest(ids) AS asin FROM numbered)
    JOIN products USING (asin)
    GROUP BY row_id
),
features AS (
    SELECT asin, mean_price_also_viewed, len(ids)::INTEGER AS count_also_viewed
    FROM numbered
    LEFT JOIN listed_prices USING (row_id)
)
SELECT
    count(*) AS count_total,
    avg(mean_price_also_viewed) AS mean_mean_price_also_viewed,
    var_samp(mean_price_also_viewed) AS variance_mean_price_also_viewed,
    count(*) - count(mean_price_also_viewed) AS num_nulls_mean_price_also_viewed,
    avg(count_also_viewed) AS mean_count_also_viewed,
    var_samp(count_also_viewed) AS variance_count_also_viewed,
    count(*) - count(count_also_viewed) AS num_nulls_count_also_viewed
FROM features
