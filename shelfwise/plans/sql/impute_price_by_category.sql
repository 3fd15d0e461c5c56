-- Every catalog row with its own price, or the median of its category or of the catalog.
WITH known AS (
    SELECT asin, nullif(categories[1][1], '') AS category, CASE WHEN isfinite(price) THEN price END AS price
    FROM products
),
medians AS (
    SELECT
        *,
        CASE WHEN category IS NOT NULL THEN quantile_disc(price, 0.5) OVER (PARTITION BY category) END
            AS of_category,
        quantile_disc(price, 0.5) OVER () AS of_catalog
    FROM known
)
SELECT
    asin,
    category,
    coalesce(price, of_category, of_catalog) AS imputed_price,
    CASE
        WHEN price IS NOT NULL THEN 'own'
        WHEN of_category IS NOT NULL THEN 'category'
        WHEN of_catalog IS NOT NULL THEN 'catalog'
        ELSE 'none'
    END AS price_source
FROM medians
