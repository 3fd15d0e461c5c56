-- The size, mean price and mean rating of every list of related products.
WITH lists AS MATERIALIZED (
    SELECT row_number() OVER () AS list_id, asin, entry.key AS relation, entry.value AS ids
    FROM (SELECT asin, unnest(map_entries(related)) AS entry FROM products)
    WHERE entry.value IS NOT NULL
),
ratings AS (
    SELECT asin, avg(overall) FILTER (isfinite(overall)) AS mean_rating, count(*) AS count_rating
    FROM reviews
    GROUP BY asin
),
targets AS (
    SELECT
        list_id,
        count(DISTINCT place) AS listed_entries,
        avg(price) FILTER (isfinite(price)) AS mean_price,
        avg(mean_rating) AS mean_rating
    FROM (SELECT list_id, unnest(ids) AS asin, generate_subscripts(ids, 1) AS place FROM lists)
    JOIN products USING (asin)
    LEFT JOIN ratings USING (asin)
    GROUP BY list_id
)
SELECT
    asin,
    relation,
    len(ids)::INTEGER AS list_length,
    coalesce(listed_entries, 0)::INTEGER AS listed_entries,
    mean_price,
    mean_rating
FROM lists
LEFT JOIN targets USING (list_id)
