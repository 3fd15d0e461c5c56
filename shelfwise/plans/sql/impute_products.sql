-- Every catalog row with its price and title filled in.
WITH known AS (
    SELECT asin, title, CASE WHEN isfinite(price) THEN try_cast(price AS FLOAT) END AS price FROM products
)
SELECT
    asin,
    coalesce(price, (SELECT avg(price)::FLOAT FROM known)) AS mean_imputed_price,
    coalesce(price, (SELECT quantile_disc(price, 0.5) FROM known)) AS median_imputed_price,
    coalesce(nullif(title, ''), 'unknown') AS unknown_imputed_title
FROM known
