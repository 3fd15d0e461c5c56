-- The length and mean price of the also-viewed list of every catalog row.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *, related['also_viewed'] AS ids FROM products
),
listed_prices AS (
    SELECT row_id, avg(price) FILTER (isfinite(price)) AS mean_price_also_viewed
    FROM (SELECT row_id, unnest(ids) AS asin FROM numbered)
    JOIN products USING (asin)
    GROUP BY row_id
)
SELECT asin, mean_price_also_viewed, len(ids)::INTEGER AS count_also_viewed
FROM numbered
LEFT JOIN listed_prices USING (row_id)
