-- One row per product, relation and listed id, with nulls where there is none.
WITH lists AS (SELECT asin, unnest(map_entries(related)) AS entry FROM products)
SELECT
    asin,
    entry.key AS relation,
    unnest(CASE WHEN len(entry.value) > 0 THEN entry.value ELSE [NULL] END) AS related_id
FROM lists
UNION ALL
SELECT asin, NULL, NULL FROM products WHERE coalesce(cardinality(related), 0) = 0
