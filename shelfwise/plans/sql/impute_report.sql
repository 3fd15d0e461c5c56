-- Summary statistics of the filled columns.
WITH known AS (
    SELECT asin, title, CASE WHEN isfinite(price) THEN try_cast(price AS FLOAT) END AS price FROM products
),
filled AS (
    SELECT
        asin,
        coalesce(price, (SELECT avg(price)::FLOAT FROM known)) AS mean_imputed_price,
        coalesce(price, (SELECT quantile_disc(price, 0.5) FROM known)) AS median_imputed_price,
        coalesce(nullif(title, ''), 'unknown') AS unknown_imputed_title
    FROM known
)
SELECT
    count(*) AS count_total,
    avg(mean_imputed_price) AS mean_mean_imputed_price,
    var_samp(mean_imputed_price) AS variance_mean_imputed_price,
    count(*) - count(mean_imputed_price) AS num_nulls_mean_imputed_price,
    avg(median_imputed_price) AS mean_median_imputed_price,
    var_samp(median_imputed_price) AS variance_median_imputed_price,
    count(*) - count(median_imputed_price) AS num_nulls_median_imputed_price,
    count(*) FILTER (unknown_imputed_title = 'unknown') AS num_unknown_titles
FROM filled
