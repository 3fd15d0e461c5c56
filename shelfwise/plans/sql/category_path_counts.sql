-- Catalog rows under every node of the category tree.
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM products),
paths AS (SELECT row_id, price, unnest(categories) AS names FROM numbered),
nodes AS (
    SELECT DISTINCT row_id, price, names[1:depth] AS path
    FROM (SELECT *, generate_subscripts(names, 1) AS depth FROM paths)
)
SELECT
    path,
    len(path)::INTEGER AS depth,
    count(*) AS product_count,
    avg(price) FILTER (isfinite(price)) AS mean_price
FROM nodes
WHERE len(list_filter(path, lambda name: name <> '')) = len(path)
GROUP BY path
