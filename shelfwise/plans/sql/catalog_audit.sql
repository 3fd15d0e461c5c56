-- The six sections of the audit, on the typed tables.
WITH review_values AS (
    SELECT * EXCLUDE (reviewer_id) REPLACE (CASE WHEN NOT isnan(overall) THEN overall END AS overall)
    FROM reviews
),
product_values AS (
    SELECT * EXCLUDE (asin) REPLACE (CASE WHEN NOT isnan(price) THEN price END AS price) FROM products
),
missing AS (
    SELECT *
    FROM (SELECT 100 * (count(*) - count(COLUMNS('.+'))) / nullif(count(*), 0) AS "reviews.\0" FROM review_values)
    POSITIONAL JOIN
        (SELECT 100 * (count(*) - count(COLUMNS('.+'))) / nullif(count(*), 0) AS "products.\0" FROM product_values)
),
prices AS (
    SELECT avg(price) AS mean, stddev_samp(price) AS std, median(price) AS "50%", min(price) AS min, max(price) AS max
    FROM products
    WHERE isfinite(price)
),
related_ids AS (SELECT unnest(flatten(map_values(related))) AS asin FROM products),
sections (section, item, value) AS (
    SELECT 'q1', item, number FROM missing UNPIVOT INCLUDE NULLS (number FOR item IN (COLUMNS(*)))
    UNION ALL
    SELECT
        'q2',
        'correlation',
        CASE WHEN min(overall) < max(overall) AND min(price) < max(price) THEN corr(overall, price) END
    FROM reviews
    JOIN products USING (asin)
    WHERE isfinite(overall) AND isfinite(price)
    UNION ALL
    SELECT 'q3', item, number FROM prices UNPIVOT INCLUDE NULLS (number FOR item IN (COLUMNS(*)))
    UNION ALL
    SELECT 'q4', coalesce(categories[1][1], ''), count(*) FROM products WHERE categories IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'q5', 'unreviewed', sign(count(asin)) FROM products ANTI JOIN reviews USING (asin)
    UNION ALL
    SELECT 'q6', 'dangling', sign(count(asin)) FROM related_ids ANTI JOIN products USING (asin)
)
SELECT *, round_even(value * 100, 0) / 100 AS rounded
FROM sections
