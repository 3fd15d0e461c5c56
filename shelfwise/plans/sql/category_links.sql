-- Links and price steps between top-level categories.
WITH listings AS (
    SELECT
        asin,
        nullif(categories[1][1], '') AS category,
        CASE WHEN isfinite(price) THEN price END AS price,
        related
    FROM products
),
lists AS (SELECT category, price, unnest(map_entries(related)) AS entry FROM listings),
sources AS (SELECT category, price, entry.key AS relation, unnest(entry.value) AS asin FROM lists)
SELECT
    relation,
    sources.category AS source_category,
    targets.category AS target_category,
    count(*) AS links,
    avg(targets.price - sources.price) AS mean_price_gap
FROM sources
JOIN listings AS targets USING (asin)
GROUP BY ALL
