-- Pairs of a reviewer and a product with several reviews.
SELECT
    reviewer_id,
    asin,
    count(*) AS review_rows,
    count(DISTINCT (rating, helpful, unix_review_time)) AS distinct_reviews,
    min(rating) AS min_rating,
    max(rating) AS max_rating
FROM (SELECT *, CASE WHEN isfinite(overall) THEN overall END AS rating FROM reviews)
WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL
GROUP BY reviewer_id, asin
HAVING count(*) > 1
