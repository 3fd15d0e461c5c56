-- The categories that every reviewer covers.
WITH listed AS (SELECT DISTINCT asin, nullif(categories[1][1], '') AS category FROM products),
counted AS (
    SELECT reviewer_id, category, count(*) AS review_rows
    FROM reviews
    JOIN listed USING (asin)
    WHERE reviewer_id IS NOT NULL AND category IS NOT NULL
    GROUP BY reviewer_id, category
)
SELECT
    reviewer_id,
    count(*)::INTEGER AS category_count,
    first(category ORDER BY review_rows DESC, category) AS main_category,
    max(review_rows) AS main_reviews,
    max(review_rows) / sum(review_rows) AS main_share
FROM counted
GROUP BY reviewer_id
