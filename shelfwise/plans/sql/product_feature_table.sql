-- All features of every catalog row.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *, related['also_viewed'] AS ids FROM products
),
listed_prices AS (
    SELECT row_id, avg(price) FILTER (isfinite(price)) AS mean_price_also_viewed
    FROM (SELECT row_id, unnest(ids) AS asin FROM numbered)
    JOIN products USING (asin)
    GROUP BY row_id
),
ratings AS (
    SELECT asin, avg(overall) FILTER (isfinite(overall)) AS mean_rating, count(*) AS count_rating
    FROM reviews
    GROUP BY asin
)
SELECT
    asin,
    mean_rating,
    count_rating,
    nullif(categories[1][1], '') AS category,
    map_values(sales_rank)[1] AS best_sales_rank,
    len(ids)::INTEGER AS count_also_viewed,
    mean_price_also_viewed,
    CASE
        WHEN isfinite(price) THEN price
        ELSE (SELECT quantile_disc(price, 0.5) FROM products WHERE isfinite(price))
    END::FLOAT AS median_imputed_price,
    coalesce(nullif(title, ''), 'unknown') AS unknown_imputed_title
FROM numbered
LEFT JOIN listed_prices USING (row_id)
LEFT JOIN ratings USING (asin)
